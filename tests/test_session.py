"""Session helpers: the shared folder."""

from types import SimpleNamespace as Stub

import pytest

from surveyframe.session import shared_dir


def unset(master):
    """A session on the given master that names no checkpoint folder."""
    scala = Stub(getCheckpointDir=lambda: Stub(isDefined=lambda: False))
    return Stub(conf=Stub(get=lambda key, default: default, set=lambda key, value: None),
                sparkContext=Stub(master=master, _jsc=Stub(sc=lambda: scala)))


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_only_local_sessions_get_a_folder_of_their_own():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            shared_dir(unset(master))
    assert shared_dir(unset("local[4]")) and shared_dir(unset("local"))
