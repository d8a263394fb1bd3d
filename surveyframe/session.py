"""Session helpers: recommended settings and the shared working folder.

Jobs that cut lineage or keep state write under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster must be shared storage
every executor can reach.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime re-planning,
# partition coalescing, skew-join splitting), session time zone UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended runtime settings on a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), shared by all executors.

    A session on one machine (a ``local`` master) gets a temporary folder if
    the setting is missing.  On a cluster a missing setting is an error: state
    and lineage cuts must be where every executor can read them.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        own = context._jsc.sc().getCheckpointDir()
        path = own.get() if own.isDefined() else None
    if not path:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="surveyframe-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")
