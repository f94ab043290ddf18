"""Ranked search against scores worked out for every document; all texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from geoloom.llm import ranked_search
from geoloom.llm.ranked_search import ImpactList, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(documents, queries, k):
    """(item_id, rank, doc_id, score) by scoring everything."""
    texts = [(i, Counter(terms(t))) for i, t in documents]
    texts = [(i, c) for i, c in texts if c]
    n, words = len(texts), sum(sum(c.values()) for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc, counts in texts:
            margin = 100 - 75 + 75 * sum(counts.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * margin)) for t in terms(text) if counts[t])
            scores.append((-score, doc))
        found = sorted(s for s in scores if s[0] < 0)[:k]
        rows += [(item, r, doc, -score) for r, (score, doc) in enumerate(found, 1)]
    return rows


@pytest.mark.parametrize("segment", [7, 64, 1 << 14])
def test_results_equal_scoring_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", segment)
    rng = random.Random(segment)
    words = ["the", "The", "of", "é", "É", "x1", "1", "çà", "naïve", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(most):
        return "".join(w + rng.choice([" ", ", ", "-", "\n", "_"]) for w in rng.choices(words, weights, k=rng.randint(0, most)))
    documents = [(i, text(60)) for i in range(700)]
    documents += [(1000 + i, "the w1 w2 w3") for i in range(40)] + [(5000, None), (5001, ""), (5002, "-- !"), (5003, "w5 " * 20_000)]
    queries = [(i, text(12)) for i in range(40)] + [(90, None), (91, "nowhere"), (92, "w1 w1 w2"), (93, "w1 w1 w2")]
    rng.shuffle(documents)
    got = ranked_search.ranked_search(
        spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, query int"), 10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(ranked(documents, queries, 10))


def test_queries_in_several_blocks(spark, monkeypatch):
    documents = [(i, f"a{i % 7} b{i % 5} c") for i in range(50)]
    queries = [(i, f"a{i % 7} b{i % 3}") for i in range(20)]
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 40)
    got = ranked_search.ranked_search(spark.createDataFrame(documents, "doc_id long, text string"),
                                      spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(documents, queries, 3))


def test_missing_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "a")], "item_id long, text string")
    got = ranked_search.ranked_search(documents, queries, 5).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [(None, 1, None), (None, 2, 3)]
    assert ranked_search.ranked_search(documents.limit(0), queries, 5).collect() == []
    assert ranked_search.ranked_search(documents, queries.limit(0), 5).collect() == []


def test_reading_stops_early_where_scores_are_settled():
    """A list of one outstanding document and a long tail is not read to its end."""
    impacts = np.concatenate([[10_000], np.full(50_000, 1)])

    class Watched(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Watched.read = max(Watched.read, at.stop)
            return super().__getitem__(at)
    places = np.arange(50_001).view(Watched)
    found, scores = best_documents([(3, ImpactList(places, impacts))], 50_001, 1)
    assert np.asarray(found).tolist() == [0] and scores.tolist() == [30_000] and Watched.read < 1000
