"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours.  Lists start from
runs of vectors on the same side of random planes and improve by comparing
vectors that are neighbours of the same vector.  Where a whole list lies above
the threshold, it may hide more: such lists are enlarged to all vectors of
their component and of other large components near it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from surveyframe.llm.components import Forest, connected_components
from surveyframe.llm.store import written
from surveyframe.llm.words import binaries
from surveyframe.sources.tables import read_table

NEIGHBOURS = 8
TREES = 4  # random orders that the first lists come from
RUN = 128  # vectors compared with each other at once
AUDIT = 2000  # about as many vectors at once are checked against all others
SEEN = 400  # links that an audit must have seen, unless it checks all vectors
CHUNK = 1024  # vectors of a component that meet as many others in one task

CHAIN = 2.0  # in place of a cosine: the two are linked, perhaps through others
_PAIRS = "id long, other long, cosine double"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(id, label, embedding, copies, unit)``: distinct vectors of each label, and scaled to length 1, under their smallest vec_id.

    Left out are vectors without a label, zero vectors and those with a
    missing or non-finite component.
    """
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy().astype(np.float64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            largest = np.zeros(len(sizes))
            np.maximum.at(largest, row, np.abs(flat))
            flat = flat / largest[row]  # so that squares neither vanish nor overflow
            yield pa.record_batch([*batch.columns, binaries(flat / np.sqrt(np.bincount(row, flat**2, len(sizes)))[row], sizes)],
                                  names=["id", "label", "copies", "embedding", "unit"])

    usable = "label is not null and vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    distinct = vectors.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    schema = StructType([StructField("id", LongType()), vectors.schema["label"], StructField("copies", LongType()), vectors.schema["embedding"], StructField("unit", BinaryType())])
    return written(distinct.select("id", "label", "copies", "embedding").mapInArrow(scale, schema), "unit-vectors")


def as_matrix(units: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(u, np.float64) for u in units.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def runs(batches: Iterator[pa.RecordBatch], keys: list[str], size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows that agree in ``keys``, at most ``size`` at a time."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        codes = [rows.column(k).dictionary_encode().indices.to_numpy() for k in keys]
        new = [0, *(np.flatnonzero(np.any([np.diff(c) != 0 for c in codes], axis=0)) + 1).tolist()]
        for a, b in zip(new, new[1:]):
            yield from (rows.slice(k, min(size, b - k)) for k in range(a, b, size))
        rest = rows.slice(new[-1])
        while len(rest) > size:
            yield rest.slice(0, size)
            rest = rest.slice(size)
    if rest is not None and len(rest):
        yield rest


def compare(group: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Pairs of a group's vectors: those that improve a list, and links that connect all pairs at the threshold."""
    ids, units, worst = group.column("id").to_numpy(), as_matrix(group.column("unit")), group.column("worst").to_numpy()
    cosine = units @ units.T
    cosine[ids[:, None] == ids] = -2
    n = len(ids)
    better = cosine > worst[:, None]
    if n > NEIGHBOURS:
        better &= cosine >= np.partition(cosine, n - NEIGHBOURS, axis=1)[:, n - NEIGHBOURS, None]
    forest = Forest(n)
    forest.link(*np.nonzero(cosine >= threshold))
    linked, root = forest.links()
    i, j = np.nonzero(better)
    return pa.record_batch([pa.array(np.concatenate((ids[i], ids[linked]))), pa.array(np.concatenate((ids[j], ids[root]))),
                            pa.array(np.concatenate((cosine[i, j], np.full(len(linked), CHAIN))))], names=["id", "other", "cosine"])


def first_pairs(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Pairs among vectors that stand together when sorted by the sides of random planes they lie on.

    Runs are cut from the sorted order, so none grows with the data.
    """
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = as_matrix(batch.column(2))
            for tree in range(TREES):
                planes = np.random.default_rng((seed, tree)).normal(size=(4096, 62))
                planes = planes[:units.shape[1]] if units.shape[1] <= 4096 else np.resize(planes, (units.shape[1], 62))
                code = (units @ planes > 0) @ (1 << np.arange(61, -1, -1))
                group = pa.array([f"{tree} {label}" for label in batch.column(1).to_pylist()])
                yield pa.record_batch([group, pa.array(code), batch.column(0), batch.column(2), pa.array(np.full(len(code), -2.0))],
                                      names=["tree", "code", "id", "unit", "worst"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (compare(group, threshold) for group in runs(batches, ["tree"], RUN))

    coded = nodes.select("id", "label", "unit").mapInArrow(sides, "tree string, code long, id long, unit binary, worst double")
    return coded.repartitionByRange("tree", "code", "id").sortWithinPartitions("tree", "code", "id").mapInArrow(meet, _PAIRS)


def nearest(pairs: DataFrame) -> DataFrame:
    """The best ``NEIGHBOURS`` pairs of each vector."""
    best = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    return (pairs.filter(F.col("cosine") < CHAIN).repartition("id").dropDuplicates(["id", "other"])
            .withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= NEIGHBOURS).drop("nth"))


def refined_pairs(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Pairs among vectors that have a neighbour in common; only those that improve a list, and links."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (compare(group, threshold) for group in runs(batches, ["centre"], RUN) if len(group) > 1)

    own = lists.groupBy("id").agg(F.collect_list("other").alias("others"), F.min("cosine").alias("least"), F.count("*").alias("n"))
    sent = (nodes.select("id", "unit").join(own, "id").withColumn("worst", F.when(F.col("n") < NEIGHBOURS, -2.0).otherwise(F.col("least")))
            .select(F.explode(F.concat("others", F.array("id"))).alias("centre"), "id", "unit", "worst"))
    # A vector may be in the lists of very many: those meet in runs, in the order of a hash.
    sent = sent.withColumn("mixed", F.xxhash64("id"))
    return sent.repartitionByRange("centre", "mixed").sortWithinPartitions("centre", "mixed").mapInArrow(meet, _PAIRS)


def joining(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links whose ends are not in the same group yet."""
    a, b = groups.toDF("id", "group_a"), groups.toDF("other", "group_b")
    return (links.join(a, "id", "left").join(b, "other", "left").filter("group_a is null or group_b is null or group_a != group_b")
            .select("id", "other", "cosine"))


def missed_links(nodes: DataFrame, groups: DataFrame, threshold: float, seed: int) -> DataFrame | None:
    """Links that join different groups, found by comparing some vectors with all others; None if there are none.

    Goes on until ``SEEN`` links were seen or all vectors compared, so that
    where links are rare, more vectors are compared.  About ``AUDIT`` vectors
    at a time are held by every task.
    """
    def against_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        ids, labels, few = table["id"].to_numpy(), np.array(table["label"].to_pylist(), object), as_matrix(table["unit"])
        for whole in batches:
            for start in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(start, CHUNK)
                units = as_matrix(batch.column(2))
                width = min(units.shape[1], few.shape[1])
                same = np.array(batch.column(1).to_pylist(), object)[:, None] == labels
                cosine = units[:, :width] @ few[:, :width].T
                i, j = np.nonzero(same & (cosine >= threshold) & (batch.column(0).to_numpy()[:, None] != ids))
                yield pa.record_batch([batch.column(0).take(pa.array(i)), pa.array(ids[j]), pa.array(cosine[i, j])], names=["id", "other", "cosine"])

    parts, seen = -(-nodes.count() // AUDIT), 0
    for part in range(parts):
        chosen = nodes.filter(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)) == part).select("id", "label", "unit").toArrow().combine_chunks()
        shared = nodes.sparkSession.sparkContext.broadcast(chosen)
        links = written(nodes.select("id", "label", "unit").mapInArrow(against_all, _PAIRS), "audited-links")
        missed = written(joining(links, groups), "missed-links")
        if not missed.isEmpty():
            return missed
        seen += links.count()
        if seen >= SEEN:
            break
    return None


def component_chunks(nodes: DataFrame, groups: DataFrame, least: int = 1) -> DataFrame:
    """``(group, chunk, chunks, label, ids, copies, units)``: the components of at least ``least`` vectors, cut into chunks."""
    members = written(nodes.join(groups.withColumnRenamed("component", "group"), "id").select("group", "id", F.col("label").cast("string").alias("label"), "copies", "unit"), "members")
    sizes = members.groupBy("group").count().filter(F.col("count") >= least).withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int")).drop("count")
    dealt = members.join(sizes, "group").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    return written(dealt.groupBy("group", "chunk", "chunks", "label").agg(
        F.collect_list("id").alias("ids"), F.collect_list("copies").alias("copies"), F.collect_list("unit").alias("units")), "chunks")


def links_between(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links between components whose members may have lists full of links, one for each two chunks that have any.

    Such lists hide links to other components.  A chunk lies within an angle
    around its mean; two chunks are compared, vector by vector, unless those
    angles keep them further apart than the threshold.
    """
    chunks = component_chunks(nodes, groups, NEIGHBOURS + 1)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                units = as_matrix(batch.column(3)[row].values)
                mean = units.sum(axis=0)
                mean /= np.linalg.norm(mean) or 1.0
                reach = np.arccos(np.clip(units @ mean, -1, 1)).max() if mean.any() else np.pi
                yield pa.record_batch([*(c.slice(row, 1) for c in batch.columns[:3]), binaries(mean, np.array([len(mean)])), pa.array([reach])],
                                      names=["label", "group", "chunk", "mean", "reach"])

    balls = written(chunks.select("label", "group", "chunk", "units").mapInArrow(surround, "label string, group long, chunk int, mean binary, reach double"), "chunk-means")
    blocks = -(-balls.count() // CHUNK) or 1
    columns = ["group", "chunk", "mean", "reach"]
    dealt = written(balls.groupBy("label", F.pmod(F.xxhash64("group", "chunk"), F.lit(blocks)).alias("block")).agg(*[F.collect_list(c).alias(c) for c in columns]), "blocks")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group, chunk, mean, reach, other, other_chunk, other_mean, other_reach = (c[row].values for c in batch.columns)
                both = as_matrix(pa.concat_arrays([mean, other_mean]))
                angle = np.arccos(np.clip(both[:len(mean)] @ both[len(mean):].T, -1, 1))
                near = angle <= reach.to_numpy()[:, None] + other_reach.to_numpy() + np.arccos(min(threshold, 1.0)) + 1e-6
                i, j = map(pa.array, np.nonzero(near & (group.to_numpy()[:, None] < other.to_numpy())))
                yield pa.record_batch([group.take(i), chunk.take(i), other.take(j), other_chunk.take(j)], names=["group", "chunk", "other_group", "other_chunk"])

    # Every two blocks of a label meet under a key of their own, so a large label spreads over many tasks.
    others = dealt.select("label", F.col("block").cast("int").alias("with"), *[F.col(c).alias(f"other_{c}") for c in columns])
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(others, ["label", "with"]).select(*columns, *[f"other_{c}" for c in columns]).mapInArrow(
        close, "group long, chunk int, other_group long, other_chunk int")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, units, others, more = (c[row].values for c in batch.columns)
                both = as_matrix(pa.concat_arrays([units, more]))
                cosine = both[:len(ids)] @ both[len(ids):].T
                i, j = np.unravel_index(cosine.argmax(), cosine.shape)
                if cosine[i, j] >= threshold:
                    yield pa.record_batch([ids.slice(i, 1), others.slice(j, 1), pa.array([CHAIN])], names=["id", "other", "cosine"])

    one = chunks.select("group", "chunk", "ids", "units")
    return (written(pairs, "close-chunks").join(one, ["group", "chunk"]).join(one.toDF("other_group", "other_chunk", "other_ids", "other_units"), ["other_group", "other_chunk"])
            .select("ids", "units", "other_ids", "other_units").mapInArrow(meet, _PAIRS))


def count_links(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``(id, linked)``: how many other vectors lie within the threshold, copies included, comparing whole components.

    Components are cut into chunks and every two chunks meet in a task of their own.
    """
    packed = component_chunks(nodes, groups)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, units, others, copies, more = (c[row].values for c in batch.columns)
                both = as_matrix(pa.concat_arrays([units, more]))
                near = (both[:len(ids)] @ both[len(ids):].T >= threshold) & (ids.to_numpy()[:, None] != others.to_numpy())
                yield pa.record_batch([ids, pa.array(near @ copies.to_numpy())], names=["id", "linked"])

    other = packed.select("group", F.col("chunk").alias("with"), F.col("ids").alias("other_ids"), F.col("copies").alias("other_copies"), F.col("units").alias("other_units"))
    pairs = packed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).join(other, ["group", "with"])
    return (pairs.select("ids", "units", "other_ids", "other_copies", "other_units").mapInArrow(meet, "id long, linked long")
            .groupBy("id").agg(F.sum("linked").alias("linked")))


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label are linked if their cosine is at least
    ``threshold``.  ``n_links`` counts a vector's links, the component is the
    smallest vec_id reachable by links, and a component keeps the vector of
    that id.  Descent goes on until a round joins no more groups, and starts
    again from other random planes until an audit of some vectors against all
    others misses nothing.  Every row gives a row
    and counts as a vector of its own, also where ids or vectors repeat; those
    without a label, zero vectors and those with missing or non-finite
    components have no links.  Other columns are ignored; no rows give no rows.
    """
    nodes = unit_vectors(vectors)
    lists, links = None, None
    for seed in count():
        pairs = written(first_pairs(nodes, threshold, seed), "pairs")
        lists = written(nearest(pairs if lists is None else pairs.unionByName(lists)), "lists")
        found = pairs.filter(F.col("cosine") >= threshold)
        links = found if links is None else links.unionByName(found)
        groups = written(connected_components(links, "id", "other"), "groups")
        while True:
            better = written(refined_pairs(nodes, lists, threshold), "pairs")
            lists = written(nearest(better.unionByName(lists)), "lists")
            fresh = written(joining(better.filter(F.col("cosine") >= threshold), groups), "new-links")
            if fresh.isEmpty():
                fresh = written(links_between(nodes, groups, threshold), "new-links")
                if joining(fresh, groups).isEmpty():
                    break
            links = links.unionByName(fresh)
            groups = written(connected_components(links, "id", "other"), "groups")
        missed = missed_links(nodes, groups, threshold, seed)
        if missed is None:
            break
        links = links.unionByName(missed)
    linked = count_links(nodes, groups, threshold)
    distinct = nodes.join(linked, "id", "left").join(groups, "id", "left").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("group"))
    return (vectors.select("vec_id", "label", "embedding").join(distinct, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings that have a label, at a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
