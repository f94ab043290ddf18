"""Phrase collocations against counting every phrase of small made-up texts."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from geoloom.llm import phrases


def expected(rows, longest, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for i in range(len(words)) for k in range(1, longest + 1)
                          if i + k <= len(words))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = Counter()
    for (lang, *words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    inner[(lang, *words[i:j])] = max(a, inner[(lang, *words[i:j])])
    found = []
    for (lang, *words), a in frequent.items():
        if inner[(lang, *words)] < a:
            score, _, left, right = min(
                (1000 * a * totals[lang] // (x * y), k, x, y) for k in range(1, len(words))
                for x, y in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "a-b", "x\x0cy", "über", "\x01", "(in)", *(f"w{i}" for i in range(30))]
    weights = [1 / (i + 1) for i in range(len(words))]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "! ", "\xa0"]
    rows = [(rng.choice(["en", "en", "en", "de", None]),
             "".join(w + rng.choice(gaps) for w in rng.choices(words, weights, k=rng.randint(0, 60)))) for _ in range(n)]
    return rows + [("en", "one fixed saying here now")] * 30 + [("en", None), ("xx", ""), ("und", "of the of the")]


@pytest.mark.parametrize("leaves", [5, 1 << 18])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, leaves):
    monkeypatch.setattr(phrases, "GROUP_LEAVES", leaves)
    rows = texts(leaves, 300)
    table = spark.createDataFrame([(a, b, 1) for a, b in rows], "lang string, text string, rank int").repartition(3)
    got = phrases.collocations(table, longest=5, least=12, best=70)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = expected(rows, 5, 12, 70)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 80


def test_suffixes_are_counted_alike_in_small_steps(monkeypatch):
    rows = [(a or "und", b or "") for a, b in texts(8, 40)]
    batches = pa.table({"lang": [r[0] for r in rows], "text": [r[1] for r in rows]}).to_batches()
    everything = SimpleNamespace(value=np.full(1 << phrases.FILTER_BITS - 3, 255, np.uint8))

    def counted():
        found = Counter()
        for batch in phrases._count_suffixes(everything, 3, 4)(iter(batches)):
            for row in batch.to_pylist():
                for suffix, n in zip(row["suffixes"], row["counts"]):
                    found[row["lang"], suffix] += n
        return +found
    whole = counted()
    monkeypatch.setattr(phrases, "STEP_BYTES", 100)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 700)
    assert counted() == whole and max(s.count(" ") for _, s in whole) == 2


def test_no_words(spark):
    empty = spark.createDataFrame([("en", None), ("en", "")], "lang string, text string")
    assert phrases.collocations(empty).collect() == []
    assert phrases.collocations(empty.limit(0)).collect() == []
