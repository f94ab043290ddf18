"""Exact top-k search by inner product over segment statistics.

A vector is cut into ever shorter segments. Two vectors' means and deviations per
segment bound their inner product from above (a lower bound of their distance):
within a segment it is at most ``length * (mean * mean + deviation * deviation)``.
Candidates pass from coarse to fine segments, each time dropping those whose
bound is below the k-th best score known so far; only survivors are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments per vector, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Candidates and queries that are compared at once.
CANDIDATES, QUERIES = 4096, 1024
#: Whole numbers up to this are exact as doubles.
EXACT = 2.0 ** 53


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` per component; null for vectors that are null or hold null, NaN or infinities."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment sqrt(length) times mean and deviation, side by side.

    The product of two such rows is the bound on the vectors' inner product.
    """
    parts = []
    for part in np.array_split(vectors.astype(float), min(segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        parts += [root * part.mean(axis=1), root * part.std(axis=1)]
    return np.column_stack(parts)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0))
    if most * max(1, queries.shape[1]) < EXACT:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    return queries @ candidates.T


def _search(k: int):
    def search(_, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        width = max([1, *(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0)
                          for t in (queries, candidates))])
        out = []
        for begin in range(0, queries.num_rows, QUERIES):
            asked = queries.slice(begin, QUERIES)
            q_ids, q = asked["id"].to_numpy(), _matrix(asked["vector"], width)
            q_stats = [_statistics(q, r) for r in RESOLUTIONS]
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q)
            for at in range(0, candidates.num_rows, CANDIDATES):
                block = candidates.slice(at, CANDIDATES)
                ids, x = block["id"].to_numpy(), _matrix(block["vector"], width)
                x_stats = [_statistics(x, r) for r in RESOLUTIONS]
                coarse = q_stats[0] @ x_stats[0].T
                for i in range(len(q)):
                    # The slack covers the rounding of the bounds.
                    least = best[i][0][-1] - 1e-6 * abs(best[i][0][-1]) - 1 if len(best[i][0]) == k else -np.inf
                    alive = np.flatnonzero((coarse[i] >= least) & (ids != q_ids[i]))
                    for stats, own in zip(x_stats[1:], q_stats[1:]):
                        alive = alive[stats[alive] @ own[i] >= least]
                    if len(alive):
                        scores = np.concatenate([best[i][0], _scores(q[i:i + 1], x[alive])[0]])
                        found = np.concatenate([best[i][1], ids[alive]])
                        order = np.lexsort((found, -scores))[:k]
                        best[i] = scores[order], found[order]
            sizes = [len(b[0]) for b in best]
            out.append(pa.table({"query_id": np.repeat(q_ids, sizes), "id": np.concatenate([b[1] for b in best]),
                                 "score": np.concatenate([b[0] for b in best])}))
        schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        return pa.concat_tables(out).cast(schema) if out else schema.empty_table()
    return search


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` greatest inner products.

    Both tables have a long ``id`` and a ``vector`` of whole numbers. Equal scores
    rank the smaller id first; a candidate with the query's own id is left out, and
    so are rows with a null id or vector. Shorter vectors end in zeros. Repeated
    candidates count each; of repeated queries one is asked. With fewer than ``k`` candidates all are
    returned; without any, or without queries, nothing is.

    Candidates are dealt out over the cluster, and every part meets the queries in
    groups of bounded size, so no task holds all of either.
    """
    spark = queries.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    queries, candidates = (t.select("id", "vector").where("id is not null and vector is not null")
                           for t in (queries, candidates))
    queries = queries.dropDuplicates(["id"])
    groups = 1 + queries.count() // (16 * QUERIES)
    part = F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int")
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    asked = (queries.withColumn("group", group)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    offered = (candidates.withColumn("part", part)
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    found = (asked.groupBy("part", "group").cogroup(offered.groupBy("part", "group"))
             .applyInArrow(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
