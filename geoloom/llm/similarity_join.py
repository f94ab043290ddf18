"""Groups of documents linked by the Jaccard similarity of their shingle sets.

Documents with equal sets are one node. Shingles are ordered from rare to
frequent; two sets that are similar enough share at least k of their first
``size - least overlap + k`` shingles, for every k. Each document picks the k
(its level) for which the estimated cost of reading and checking candidates is
least: common shingles make it post a longer prefix and ask for more matches.
A pair needs as many shared prefix shingles as the lower level of the two.

Only groups are asked for, so pairs inside a group need no check. Each node is
first checked against the smallest node it meets; the groups that this gives
then leave few pairs, those between different groups, to be counted and checked.

Where many sets share a shingle (variants of one text, a passage in wide use),
pairs would grow with the square of their number. There every set is compared
with one central set only, which leaves its differences from it: shingles that
just one of the two has. Two sets differ from each other by what is in only one
of their lists of differences, so similar sets have most of these in common, and
a join on the rarest differences finds the pairs. Two sets that are both similar
to the central one are in its group already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.llm.shingles import mix, shingle_sets
from geoloom.llm.storage import staged
from geoloom.llm.workers import frugal
from geoloom.operators.components import connected_components

#: Cells that estimate how many documents hold a shingle, in so many slices.
FREQUENCY_CELLS, SLICES = 1 << 20, 64
#: Cells that tell whose sets are needed.
NODE_CELLS = 1 << 23
#: Highest level, and the cost of checking a pair in terms of reading one posting.
LEVELS, CHECK_COST = 6, 20
#: Sets that share a shingle are paired up to this number, and compared through a central set beyond it.
#: A set so compared posts a fifth of its size again, which is dearer than a few dozen pairs.
PAIRED = 32


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets have equal names."""
    total = np.bitwise_xor.reduce(mix(shingles + np.uint64(1))) + np.add.reduce(shingles)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)


def _named(text: str, words: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = [], []
            for s in shingle_sets(batch.column(text), words):
                nodes.append(_node(s) if len(s) else None)
                sizes.append(len(s))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())],
                [*batch.schema.names, "node", "n_shingles"])
    return name


def _counted(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column(0), words):
                np.add.at(cells, _cells(s), 1)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(range(SLICES), pa.int32()),
            "cells": pa.array([c.tobytes() for c in np.split(cells.astype(np.uint32), SLICES)], pa.binary())})
    return count


def _added(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_CELLS // SLICES, np.int64)
    for batch in batches:
        for cells in batch.column("cells"):
            total += np.frombuffer(cells.as_py(), np.uint32)
    yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()),
                                      "cells": pa.array([total.tobytes()], pa.binary())})


def shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """Estimated number of documents per shingle cell, over all of ``texts``.

    The table has FREQUENCY_CELLS numbers whatever the size of the corpus.
    Shingles that share a cell count together, which can only make the order of
    shingles worse, never a result wrong.
    """
    counted = texts.mapInArrow(frugal(_counted(words)), "slice int, cells binary")
    slices = counted.groupBy("slice").applyInArrow(_added, "slice int, cells binary").collect()
    cells = np.zeros((SLICES, FREQUENCY_CELLS // SLICES), np.int64)
    for row in slices:
        cells[row["slice"]] = np.frombuffer(row["cells"], np.int64)
    return cells.ravel()


def least_overlap(size, percent: int):
    """Fewest shingles that a set of ``size`` shares with any set similar to it."""
    return -(-size * percent // 100)


def prefix(shingles: np.ndarray, frequency: np.ndarray, usual: float, percent: int) -> tuple[int, np.ndarray]:
    """The level a set picks, and the shingles it posts for it, rare ones first."""
    often = frequency[_cells(shingles)]
    order = np.lexsort((shingles, often))
    overlap = least_overlap(len(shingles), percent)
    levels = np.arange(1, min(LEVELS, overlap) + 1)
    lengths = len(shingles) - overlap + levels
    # Every cell holds about `usual` documents by chance.
    readings = np.cumsum(np.maximum(often[order] - usual, 0) + 1)[lengths - 1]
    level = int(levels[np.argmin(readings + CHECK_COST * readings / levels)])
    return level, shingles[order[:len(shingles) - overlap + level]]


def _prefixes(words: int, percent: int, frequency):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = float(np.median(frequency.value))
        for batch in batches:
            nodes, sizes, levels, posted = [], [], [], []
            for s in shingle_sets(batch.column(0), words):
                if len(s):
                    level, first = prefix(s, frequency.value, usual, percent)
                    nodes.append(_node(s))
                    sizes.append(len(s))
                    levels.append(level)
                    posted.append(first.view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in posted])]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(nodes, pa.int64()), "size": pa.array(sizes, pa.int32()),
                "level": pa.array(levels, pa.int32()),
                "shingles": pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(posted or [np.zeros(0, np.int64)])))})
    return post


def _node_cells(nodes: np.ndarray) -> np.ndarray:
    return nodes & (NODE_CELLS - 1)


def node_flags(nodes: DataFrame):
    """NODE_CELLS flags for the column ``node``, whatever its length; nodes that share a cell pass too."""
    cells = nodes.select(F.col("node").bitwiseAND(NODE_CELLS - 1).cast("int").alias("cell")).distinct()
    flags = np.zeros(NODE_CELLS, bool)
    packed = cells.mapInArrow(_packed_cells, "cells binary").collect()
    for row in packed:
        flags[np.frombuffer(row["cells"], np.int32)] = True
    return nodes.sparkSession.sparkContext.broadcast(np.packbits(flags))


def _packed_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"cells": pa.array([batch.column(0).to_numpy().tobytes()], pa.binary())})


def _sets(words: int, flags):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(flags.value)
        for batch in batches if wanted.any() else ():
            sets = [(n, s.tobytes()) for s in shingle_sets(batch.column(0), words)
                    if len(s) and wanted[_node_cells(n := _node(s))]]
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in sets], pa.int64()),
                                              "members": pa.array([m for _, m in sets], pa.binary())})
    return hashed


def differences(one: np.ndarray, central: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Shingles that only one of two sets has, those expected in few such lists first.

    Other sets around the central one lack a shingle of it the more often, the
    rarer it is among its shingles. The order depends on the central set alone.
    """
    added = np.setdiff1d(one, central, assume_unique=True)
    missing = np.setdiff1d(central, one, assume_unique=True)
    often = frequency[_cells(central)].max() - frequency[_cells(missing)]
    both = np.concatenate([added, missing])
    return both[np.lexsort((both, np.concatenate([frequency[_cells(added)], often])))]


def _compared(percent: int, frequency):
    def first_differences(a: np.ndarray, b: np.ndarray, apart: int, similar: bool) -> np.ndarray:
        # By the bounds in `pairs_by_difference`: half of them, if the other set must be far from the central one.
        most = len(a) * (100 - percent) // percent
        if similar:
            most = (apart + max(len(a) - len(b), 0) * (100 - percent) // (100 + percent) + 1) // 2
        return differences(a, b, frequency.value)[:most + 1].view(np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, central in enumerate(batch.column("central").to_pylist()):
                a, b = (np.frombuffer(batch.column(c)[i].as_py(), np.uint64) for c in ("members_a", "members_b"))
                both = np.concatenate([a, b])
                both.sort()
                apart = len(both) - 2 * int((both[1:] == both[:-1]).sum())
                similar = apart * (100 + percent) <= len(both) * (100 - percent)
                if similar or central:
                    rows.append((i, similar, len(a), apart,
                                 first_differences(a, b, apart, similar) if central else None))
            i, similar, size, apart, first = zip(*rows) if rows else [()] * 5
            kept = batch.select(["a", "b"]).take(pa.array(i, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(similar, pa.bool_()), pa.array(size, pa.int64()),
                 pa.array(apart, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                ["a", "b", "similar", "size", "apart", "first"])
    return compare


def central_sets(postings: DataFrame) -> DataFrame:
    """(a, b): every set of ``postings`` with the central set ``b`` of each of its shingles.

    Of the sets that hold a shingle, the central one has the greatest part of its shingles in ``postings``.
    """
    weight = postings.groupBy("node").agg((F.count("*") / F.first("size")).alias("weight"))
    central = (postings.join(weight, "node").groupBy("shingle")
               .agg(F.max_by("node", F.struct("weight", "node")).alias("b")))
    return (postings.join(central, "shingle").where("node <> b")
            .select(F.col("node").alias("a"), "b").distinct())


def pairs_by_difference(compared: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets around one central set that can be similar, unless both are similar to it.

    Similar sets differ in at most ``m = (100 - percent) / (100 + percent)`` of
    their summed sizes. If x and y are their distances from the central set, they
    share (x + y - m) / 2 differences from it or more, so the first they share is
    among the first (x - y + m) / 2 + 1 of the one and (y - x + m) / 2 + 1 of the other.
    """
    one = (compared.where("first is not null")
           .select("a", F.col("b").alias("central"), "similar", "size", "apart",
                   F.posexplode("first").alias("place", "shingle")))
    other = one.select("central", "shingle",
                       *[F.col(c).alias(f"{c}_b") for c in ("a", "similar", "size", "apart", "place")])
    most = f"((size + size_b) * {100 - percent}) div {100 + percent}"
    near = F.expr(f"""a < a_b and not (similar and similar_b)
        and 100 * least(size, size_b) >= {percent} * greatest(size, size_b)
        and 2 * place <= apart - apart_b + {most} and 2 * place_b <= apart_b - apart + {most}""")
    return (one.join(other, (one["central"] == other["central"]) & (one["shingle"] == other["shingle"]) & near)
            .select("a", F.col("a_b").alias("b")).distinct())


def similarity_groups(rows: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                      key: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """``rows`` with ``n_shingles``, ``group`` and ``component_id``.

    Two rows are linked when their sets of distinct shingles of ``words`` words
    have a Jaccard similarity of at least ``percent`` hundredths; a group is what
    links connect. ``component_id`` is the smallest ``key`` of the group, null if
    all are null. Null texts and texts without words have an empty set, no group
    (null), and their own key as ``component_id``. Repeated rows are in one group.
    Without ``keep_text`` the text is left out of the result. Columns of ``rows``
    named like the new ones are replaced.
    """
    rows = rows.drop("n_shingles", "group", "component_id")
    own = {c: f"_row_{i}" for i, c in enumerate(rows.columns)}
    table = rows.withColumnsRenamed(own)
    id_, body = own[key], own[text]
    texts = table.select(body)

    def named(some: DataFrame) -> DataFrame:
        return some.mapInArrow(frugal(_named(body, words)), T.StructType(
            [*some.schema, T.StructField("node", T.LongType()), T.StructField("n_shingles", T.LongType())]))

    if keep_text:
        result, names = named(table), named(table.select(id_, body)).select(id_, "node")
    else:
        result = names = staged(named(table).drop(own.pop(text)), "names")

    frequency = rows.sparkSession.sparkContext.broadcast(shingle_frequencies(texts, words))
    prefixes = texts.mapInArrow(frugal(_prefixes(words, percent, frequency)),
                                "node long, size int, level int, shingles array<long>").dropDuplicates(["node"])
    holders = Window.partitionBy("shingle")
    # Only shingles that a second set posts too are kept.
    postings = staged(prefixes.select("node", "size", "level", F.explode("shingles").alias("shingle"))
                      .withColumn("least", F.min("node").over(holders))
                      .withColumn("holders", F.count("*").over(holders))
                      .where("holders > 1"), "postings")
    few, many = postings.where(f"holders <= {PAIRED}"), postings.where(f"holders > {PAIRED}")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = staged(pairs, "pairs")
        met = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        sets = staged(texts.mapInArrow(frugal(_sets(words, node_flags(met))), "node long, members binary")
                      .dropDuplicates(["node"]), "sets")
        a = sets.select(F.col("node").alias("a"), F.col("members").alias("members_a"))
        b = sets.select(F.col("node").alias("b"), F.col("members").alias("members_b"))
        return staged(pairs.join(a, "a").join(b, "b").select("a", "b", "central", "members_a", "members_b")
                      .mapInArrow(frugal(_compared(percent, frequency)), "a long, b long, similar boolean, size long, "
                                  "apart long, first array<long>"), "compared")

    nodes = postings.select(F.col("node").alias("id")).distinct()
    # These pairs only save work below: what they miss is found among the open pairs.
    nearest = (few.where("node > least").groupBy("node", "least", "level").agg(F.count("*").alias("n"))
               .where("n >= level").groupBy("node").agg(F.max_by("least", F.struct("n", "least")).alias("b"))
               .select(F.col("node").alias("a"), "b"))
    first = compared(nearest.withColumn("central", F.lit(False))
                     .unionByName(central_sets(many).withColumn("central", F.lit(True))))
    links = first.where("similar").select("a", "b")
    groups = connected_components(nodes, links, src="a", dst="b")

    placed = few.join(groups.withColumnRenamed("id", "node"), "node").drop("least", "holders")
    other = placed.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "size", "level", "component")])
    open_pairs = (placed.join(other, "shingle")
                  .where("component <> component_b and node < node_b")
                  .where(f"100 * least(size, size_b) >= {percent} * greatest(size, size_b)")
                  .groupBy(F.col("node").alias("a"), F.col("node_b").alias("b"))
                  .agg(F.count("*").alias("n"), F.min(F.least("level", "level_b")).alias("level"))
                  .where("n >= level").select("a", "b"))
    rest = compared(open_pairs.unionByName(pairs_by_difference(first, percent)).distinct()
                    .withColumn("central", F.lit(False)))
    groups = connected_components(nodes, links.unionByName(rest.where("similar").select("a", "b")),
                                  src="a", dst="b")

    grouped = (names.where("node is not null").groupBy("node").agg(F.min(id_).alias("least"))
               .join(groups.withColumnRenamed("id", "node"), "node", "left")
               .select("node", "least", F.coalesce("component", "node").alias("group")))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    found = grouped.select("node", "group").join(least, "group")
    return (result.join(found, "node", "left")
            .select(*[F.col(v).alias(c) for c, v in own.items()], "n_shingles", "group",
                    F.when(F.col("node").isNull(), F.col(id_)).otherwise(F.col("component_id"))
                    .alias("component_id")))
