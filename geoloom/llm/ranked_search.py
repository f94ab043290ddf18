"""Ranked lexical search by impact-sorted lists, read from the top without random access.

The corpus is cut into segments of bounded size, each an inverted index of its
own. Inside a segment the lists of a query's terms are read from the greatest
impact down. Every document has a lower bound (what was read of it) and an upper
bound (that plus the next unread impact of each list it has not appeared in).
Reading ends when no document that could still be among the best has bounds that
differ, so membership, ties and scores are final. The best of earlier segments
raise the bar for later ones, and only each task's best rows are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.storage import staged

#: Documents and characters after which a segment of the index is closed.
SEGMENT_DOCS, SEGMENT_CHARS = 1 << 14, 1 << 26
#: Bytes of query text that go through the index together.
QUERY_BYTES = 1 << 24
#: Entries first read from every list; each further read is four times as long.
FIRST_READ = 256

#: Stands for a missing document id, so that it sorts first.
NO_ID = -(1 << 63)

#: ASCII letters and digits and everything beyond ASCII make up terms; A to Z become a to z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))

SEGMENT_SCHEMA = ("doc_ids array<long>, sizes array<long>, terms array<int>, holders array<int>, "
                  "places array<int>, counts array<int>")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _index_segments(vocabulary, segment_docs: int):
    def segment(ids: list, sizes: list[int], lists: dict[int, tuple[list, list]]) -> pa.RecordBatch:
        terms = sorted(lists)
        row = {"doc_ids": ids, "sizes": sizes, "terms": terms, "holders": [len(lists[t][0]) for t in terms],
               "places": np.concatenate([np.array(lists[t][0], np.int32) for t in terms] or [np.zeros(0, np.int32)]),
               "counts": np.concatenate([np.array(lists[t][1], np.int32) for t in terms] or [np.zeros(0, np.int32)])}
        kinds = {"doc_ids": pa.int64(), "sizes": pa.int64()}
        return pa.RecordBatch.from_pydict(
            {name: pa.array([values], pa.list_(kinds.get(name, pa.int32()))) for name, values in row.items()})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        ids, sizes, lists, chars = [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                terms = terms_of(text)
                if not terms:
                    continue
                for term, n in Counter(filter(known.__contains__, terms)).items():
                    places, counts = lists.setdefault(known[term], ([], []))
                    places.append(len(ids))
                    counts.append(n)
                ids.append(doc_id)
                sizes.append(len(terms))
                chars += len(text)
                if len(ids) == segment_docs or chars >= SEGMENT_CHARS:
                    yield segment(ids, sizes, lists)
                    ids, sizes, lists, chars = [], [], {}, 0
        if ids:
            yield segment(ids, sizes, lists)
    return index


@dataclass
class ImpactList:
    """Documents of one term in a segment, those with the greatest impact first."""

    places: np.ndarray
    impacts: np.ndarray


def best_documents(lists: list[tuple[int, ImpactList]], n_docs: int, k: int, bar: int = 1
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of all documents that score at least ``bar`` and the k-th best score.

    ``lists`` holds a weight and an impact-sorted list per term. More than k
    documents come back where several tie for the last place.
    """
    lower = np.zeros(n_docs, np.int64)
    seen = np.zeros((len(lists), n_docs), bool)
    # The most that the unread part of each list can add to a document.
    ahead = np.array([w * int(x.impacts[0]) if len(x.impacts) else 0 for w, x in lists], np.int64)
    begin, length = 0, FIRST_READ
    while True:
        for i, (weight, found) in enumerate(lists):
            if ahead[i]:
                read = slice(begin, begin + length)
                lower[found.places[read]] += weight * found.impacts[read]
                seen[i, found.places[read]] = True
                ahead[i] = weight * int(found.impacts[begin + length]) if begin + length < len(found.impacts) else 0
        begin, length = begin + length, length * 4
        if n_docs > k:
            bar = max(bar, int(np.partition(lower, n_docs - k)[n_docs - k]))
        unread = np.flatnonzero(ahead)
        hopeful = np.flatnonzero(lower + ahead.sum() >= bar)
        missing = np.zeros(len(hopeful), np.int64)
        for i in unread:
            missing += np.where(seen[i, hopeful], 0, ahead[i])
        hopeful, missing = hopeful[lower[hopeful] + missing >= bar], missing[lower[hopeful] + missing >= bar]
        if not missing.any():
            return hopeful, lower[hopeful]


def _search_segments(shipped, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = shipped.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                        for name in batch.schema.names}
                margin = 25 + 75 * part["sizes"] * n_docs // n_terms
                ends = np.cumsum(part["holders"])
                lists = {}
                for term, begin, end in zip(part["terms"].tolist(), (ends - part["holders"]).tolist(), ends.tolist()):
                    places, counts = part["places"][begin:end], part["counts"][begin:end].astype(np.int64)
                    impacts = 1_000_000_000 * counts // (1000 * counts + 8 * margin[places])
                    order = np.argsort(-impacts, kind="stable")
                    lists[term] = ImpactList(places[order], impacts[order])
                for q, terms in enumerate(queries):
                    held = [(n * weights[t], lists[t]) for t, n in terms.items() if t in lists and weights[t] > 0]
                    if not held:
                        continue
                    bar = -best[q][-1][0] if len(best[q]) == k else 1
                    places, scores = best_documents(held, len(part["doc_ids"]), k, bar)
                    best[q] = sorted(best[q] + list(zip((-scores).tolist(), part["doc_ids"][places].tolist())))[:k]
        rows = [(q, doc_id, -score) for q, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_pydict({
            name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(("query", "doc_id", "score"))})
    return search


def _search_block(documents: DataFrame, queries: list[tuple], k: int, query_schema) -> DataFrame:
    spark = documents.sparkSession
    counted = [Counter(terms_of(text)) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for c in counted for t in c))}
    shipped = spark.sparkContext.broadcast(vocabulary)
    index = staged(documents.mapInArrow(_index_segments(shipped, SEGMENT_DOCS), SEGMENT_SCHEMA), "search-index")
    n_docs, n_terms = index.select(
        F.sum(F.size("doc_ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    # One row per term of this block of queries.
    holders = dict(index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
                   .groupBy("t.terms").agg(F.sum("t.holders")).collect())
    weights = [math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * holders.get(i, 0) + 1)))
               for i in range(len(vocabulary))]
    shipped = spark.sparkContext.broadcast(
        ([{vocabulary[t]: n for t, n in c.items()} for c in counted], weights, n_docs, n_terms))
    found = index.mapInArrow(_search_segments(shipped, k), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(queries)], query_schema)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def ranked_search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best documents (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, best first and ties by
    ascending doc_id. Terms are runs of ASCII letters and digits and of
    characters beyond ASCII; only A to Z are lower-cased. A term that half of all
    documents hold weighs about 700, a rare one up to 1000 times the logarithm of
    their number. Only scores above 0 count. Null and empty texts have no terms:
    such documents are never found and such queries have no rows. Repeated
    documents each take a place, and repeated queries each get their rows. A missing
    doc_id sorts first.
    Further columns of both tables are ignored.

    Queries travel to every task in blocks of about QUERY_BYTES; each block reads
    the documents once.
    """
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.col("text").cast("string"))
    queries = queries.select("item_id", F.col("text").cast("string"))
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // QUERY_BYTES) or 1
    schema = queries.select(F.lit(0).alias("query"), "item_id").schema
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search_block(documents, rows, k, schema)
        found = part if found is None else found.unionByName(part)
    return found
