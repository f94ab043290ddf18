"""Mixing, sharding, tokens, search and near copies on small rows made up for the tests."""

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from geoloom.llm import bpe, mixing, sharding, similarity_join, vector_search
from geoloom.llm.shingles import shingle_sets


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_match_the_public_library_and_decode_back(spark, ranks):
    rng = random.Random(1)
    odd = "ab cé ßñ中 \n\t\r\x0b\x1c\x85\xa0　's'll12²Ⅷ.,!?́😀"
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    texts += [None, "", "<|endoftext|>", "word " * 50_000, "x" * 3000, "same text", "same text"]
    rows = spark.createDataFrame([(i, t, "old", [1, None]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, block array<int>").repartition(3).cache()
    got = bpe.decode(bpe.encode(rows, ranks), ranks)
    assert got.columns == ["doc_id", "block", "token_ids", "decoded"]
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: r for r in got.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == library.encode_ordinary(text or ""), text
        assert found[i]["decoded"] == (text or "").encode() and found[i]["block"] == [1, None]


def test_pieces_are_words_of_the_whole_text(monkeypatch):
    rng = random.Random(11)
    odd = ["a", "b", "é", "ß", " ", " ", " ", "\n", "\xa0", "\x85", "\u2003", "\u3000", "中", "1", "'s", "’", ".", "\x1c"]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(3000)] + [None, "", " ", "  "]
    split = regex.compile(bpe.SPLIT_PATTERN).findall
    for hashes in (bpe.BYTES, np.ones(256, np.uint64)):  # the second makes different pieces share hashes
        monkeypatch.setattr(bpe, "BYTES", hashes)
        pieces = bpe.Pieces(pa.array(texts), bpe.SPLIT_PATTERN)
        places, sizes = pieces.positions()
        words = iter([pieces.words[i].decode() for i in places])
        assert [[next(words) for _ in range(n)] for n in sizes] == [split(t or "") for t in texts]


def test_long_words_merge_like_short_ones(monkeypatch, ranks):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 199))).encode() for _ in range(300)] + [b"a" * 150]
    short = [bpe.merge_word(w, ranks) for w in words]
    monkeypatch.setattr(bpe, "SCANNED_BYTES", 1)
    assert [bpe.merge_word(w, ranks) for w in words] == short
    started = time.monotonic()
    long = bpe.merge_word(("".join(rng.choices("abcdeinorst", k=1_000_000))).encode(), ranks)
    assert len(long) > 200_000 and time.monotonic() - started < 60


def test_no_tokens_without_rows(spark, ranks):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []


def test_budget_is_met_exactly_where_it_can_be():
    rng = random.Random(2)
    for _ in range(300):
        sizes = rng.sample(range(0, 40), rng.randint(1, 6))
        counts = [rng.randint(1, 4) for _ in sizes]
        budget = rng.randint(0, 150)
        taken = mixing.fit_budget(sizes, counts, budget)
        assert all(0 <= k <= n for k, n in zip(taken, counts))
        sums = {0}
        for size in (s for s, n in zip(sizes, counts) for _ in range(n)):
            sums |= {s + size for s in sums}
        assert sum(s * k for s, k in zip(sizes, taken)) == max(s for s in sums if s <= budget)
    assert sum(s * k for s, k in zip([7, 11], mixing.fit_budget([7, 11], [50, 50], 200))) == 200
    sizes = list(range(1, 3000))
    taken = mixing.fit_budget(sizes, [40] * len(sizes), 90_000_001)
    assert sum(s * k for s, k in zip(sizes, taken)) == 90_000_001


def filled(sizes, weights, most):
    """Targets by sharing out the excess again and again."""
    open_, target, left = set(sizes), dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        whole = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / whole
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = float(most * sizes[s])
                open_.discard(s)
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    names = [None, "a", "b", "é", "zero", "B"]
    rows = [(i, s, 0 if s == "zero" else int(rng.paretovariate(1.1)) % 900, "x") for i, s in
            enumerate(rng.choices(names, weights=[1, 30, 2, 5, 1, 3], k=3000))]
    rows += [(None, "a", None, "x"), (5000, "a", 7, "x"), (5000, "a", 7, "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    first, again = (mixing.mix_sources(table.repartition(n), ["doc_id"], [1, 2, 3], seed=9).collect() for n in (2, 7))
    assert Counter(first) == Counter(again) and len(first) == len(rows)
    sizes = Counter()
    for _, s, n, _ in rows:
        sizes[s] += n or 0
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    want = filled(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    taken = Counter()
    for r in first:
        assert 0 <= r["copies"] <= 3 and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        taken[r["source"]] += (r["size"] or 0) * r["copies"]
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)


def test_words_are_counted(spark):
    texts = [None, "", " \t ", "a", " a\x0bb c  d\n"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count("text")).collect()
    assert [r[0] for r in got] == [0, 0, 0, 1, 3]


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 100), "x") for i in range(5000)] + [(7, 50, "x"), (7, 50, "x"), (None, None, "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, size long, shard string")
    got = sharding.balanced_shards(table, ["doc_id"], "size", 16).collect()
    assert len(got) == len(rows)
    share = sum(n or 0 for _, n, _ in rows) / 16
    last = -1
    for shard in range(16):
        own = sorted((r for r in got if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own)))
        ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in own]
        assert ids == sorted(ids) and ids[0] >= last
        assert abs(sum(r["size"] or 0 for r in own) - share) <= 100
        last = ids[-1]


def test_operators_keep_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long, text string")
    assert mixing.mix_sources(empty, ["doc_id"], [1]).collect() == []
    assert sharding.balanced_shards(empty, ["doc_id"], "size", 4).collect() == []
    assert similarity_join.similarity_groups(empty).collect() == []
    nothing = sharding.balanced_shards(spark.createDataFrame([(1, 0), (2, None)], "id long, n long"), ["id"], "n", 4)
    assert sorted((r["id"], r["shard"], r["slot"]) for r in nothing.collect()) == [(1, 0, 0), (2, 0, 1)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_set(text, n):
    words = words_of(text)
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else \
        {tuple(words)} if words else set()


def near_copies(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=30)
    texts = []
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.randint(1, 90))
        if rng.random() < 0.3:
            words += passage
        for _ in range(rng.choice([1, 1, 2, 9])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return texts[:n]


def plain_groups(sets, percent):
    """The least id of each id's group, from all pairs."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_groups_match_all_pairs(spark, words, percent):
    texts = near_copies(words, 400) + [None, "", "  \n", "Two Words", "two\twords", "two words more", "é É"]
    rows = [(i * 3, t, "x", "y") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id string")
    sets = {i * 3: plain_set(t, words) for i, t in enumerate(texts)}
    least = plain_groups(sets, percent)
    got = similarity_join.similarity_groups(table, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), least[i]) for i, s in sets.items()}
    assert len(got) == len(rows) and all(r["node"] == "x" for r in got)
    assert all((r["group"] is None) == (not sets[r["doc_id"]]) for r in got)


def variants(seed, n):
    """Texts around a few models, each a few changed, added or lost words away from one of them or from a variant."""
    rng = random.Random(seed)
    first = [f"m{i}" for i in range(120)]
    models = [first, first[:100] + [f"k{i}" for i in range(30)], first[40:] + [f"j{i}" for i in range(20)]]
    texts = []
    for i in range(n):
        words = list(rng.choice(models))
        for _ in range(rng.randint(1, 6)):
            place = rng.randrange(len(words))
            words[place:place + rng.randint(0, 2)] = [f"e{rng.randrange(40)}"] * rng.randint(0, 2)
        texts.append(" ".join(words))
        if rng.random() < 0.1:
            models.append(words)
    return texts


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 90)])
def test_many_variants_of_one_text_match_all_pairs(spark, words, percent):
    texts = variants(percent, 300)
    sets = {i: plain_set(t, words) for i, t in enumerate(texts)}
    least = plain_groups(sets, percent)
    assert 3 < len(set(least.values())) < 290
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = similarity_join.similarity_groups(table, words, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == least


def test_repeated_and_null_ids_are_grouped(spark):
    text = "one two three four five six seven"
    rows = [(4, text), (4, text), (None, text), (9, text + " "), (None, "apart from all the other texts here")]
    got = similarity_join.similarity_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["component_id"] or -1) for r in got) == [-1, 4, 4, 4, 4]


def test_long_texts_are_hashed_like_short_ones():
    import pyarrow as pa
    long = " ".join(str(i) for i in range(300_000))
    sets = list(shingle_sets(pa.array(["1 2 3 4 5", long, None, "1 2 3 4 5"]), 4))
    assert [len(s) for s in sets] == [2, 299_997, 0, 2]
    assert np.isin(sets[0], sets[1]).all() and (sets[0] == sets[3]).all()


def test_search_matches_all_scores(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-900, 900, (700, 24))
    vectors[100:140] = vectors[100]
    rows = [(i, [float(x) / 1024 for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (904, []),
           (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, raw array<float>")
    table = table.select("id", vector_search.whole_components(table["raw"], 1024).alias("vector"))
    got = vector_search.top_inner_products(table.where("id % 50 = 0"), table, 10).collect()
    padded = {**dict(enumerate(vectors)), 904: np.zeros(24, int), 905: np.array([1024] + [0] * 23)}
    ids = np.array(list(padded))
    stacked = np.stack(list(padded.values()))
    want = set()
    for q in range(0, 700, 50):
        scores = stacked @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        want |= {(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    few = table.where("id < 3")
    assert vector_search.top_inner_products(few, few, 10).count() == 6
    assert vector_search.top_inner_products(few.where("false"), few, 10).collect() == []
