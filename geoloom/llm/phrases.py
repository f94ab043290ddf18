"""Phrase collocations from depth-truncated suffix trees, built group by group.

Every word of the corpus begins a suffix of at most ``longest`` words. A suffix
tree over all of them would hold the count of every phrase, but no machine holds
such a tree. So it is cut vertically: word prefixes are packed into groups whose
subtrees fit a memory budget, a prefix too large for it is lengthened by a word,
and each group's subtrees are built by themselves. The count of a phrase is the
total of the leaves below its node.

Suffixes end early where a longer one could not be frequent. Two passes before
count hashed words and neighbouring pairs, then triples of frequent pairs, and leave
a bit map of fixed size with those that may be frequent. Hashes only save work: what
passes by mistake is counted and dropped later, and frequent phrases always pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.shingles import BASE, LETTERS, POWERS, mix
from geoloom.llm.storage import staged
from geoloom.llm.workers import frugal

#: Bytes of text that are hashed at once; a longer text is hashed alone.
STEP_BYTES = 1 << 18
#: Bytes of text whose suffixes are counted together before they are shuffled.
BLOCK_BYTES = 1 << 25
#: Leaves of suffix trees that one group may hold.
GROUP_LEAVES = 1 << 18
#: The bit map of possibly frequent words and pairs has two to this power bits.
FILTER_BITS = 27
#: Hashes are counted by so many leading bits.
COUNTED_BITS = 44

#: What a byte does: 0 belongs to a word, 1 ends a word, 2 ends a piece.
ENDS = np.zeros(256, np.uint8)
ENDS[[9, 32]] = 1
ENDS[[10, 11, 12, 13, *b".,;:!?"]] = 2


class Words:
    """All words of some texts: where they lie, their hashes, and which follow each other in a piece."""

    def __init__(self, texts: list[bytes], seeds: np.ndarray):
        self.data = data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        ends = ENDS[data]
        inside = np.concatenate([[False], ends == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.stop = edges[::2], edges[1::2]
        up, down = POWERS.upto(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * up[:len(data)])])
        # Equal words of different languages are different words.
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, "right")
        self.text = text
        self.hash = mix((sums[self.stop] - sums[self.start]) * down[self.start] + seeds[text])
        breaks = np.concatenate([[0], np.cumsum(ends == 2)])
        #: Whether the next word belongs to the same piece.
        self.joined = np.zeros(len(self.start), bool)
        self.joined[:-1] = breaks[self.start[1:]] == breaks[self.start[:-1]]
        self.pair = mix(self.hash[:-1] * np.uint64(BASE) + self.hash[1:])

    def marked_pairs(self, bits: np.ndarray) -> np.ndarray:
        """For every word whether it and the next one may be a frequent pair."""
        return np.append(self.joined[:-1] & _marked(bits, self.pair), np.zeros(min(1, len(self.hash)), bool))

    def triples(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where three words begin that are made of two ``pairs``, and their hashes."""
        at = np.flatnonzero(pairs[:-1] & pairs[1:])
        return at, mix(self.pair[at] * np.uint64(BASE) + self.hash[at + 2])


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _steps(batches: Iterator[pa.RecordBatch], languages: dict[str, int]) -> Iterator[Words]:
    """The words of consecutive texts, about STEP_BYTES each time; ``languages`` numbers the names met."""
    def words() -> Words:
        known = list(languages)
        seeds = np.array([_seed(known[n]) for n in numbers], np.uint64)
        found = Words(texts, seeds)
        found.language = np.array(numbers, np.int32)[found.text]
        return found

    texts, numbers, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py().encode()
            texts.append(text)
            numbers.append(languages.setdefault(lang.as_py(), len(languages)))
            size += len(text)
            if size >= STEP_BYTES:
                yield words()
                texts, numbers, size = [], [], 0
    if texts:
        yield words()


def _seed(language: str) -> int:
    """A number for each language, the same in every task."""
    value = 0
    for byte in language.encode():
        value = (value * BASE + byte + 1) % (1 << 64)
    return value


def _merged(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the totals of their counts."""
    value, count = np.concatenate(values), np.concatenate(counts)
    order = np.argsort(value)
    value, count = value[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, int)
    return value[first], np.add.reduceat(count, first) if len(first) else count


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _count_hashes(parts: int, shipped=None):
    """Rows of (part, hashes, counts): how often words and pairs occur in each block of texts.

    With a bit map of pairs it counts triples instead.
    """
    shift = np.uint64(64 - COUNTED_BITS)
    borders = np.array([-(-(p << COUNTED_BITS) // parts) for p in range(parts + 1)], np.uint64)

    def block(found: list[np.ndarray]) -> pa.RecordBatch:
        value, n = _merged(found, [np.ones(len(f), np.int64) for f in found])
        cut = np.searchsorted(value, borders).tolist()
        rows = [(p, a, b) for p, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, _, _ in rows], pa.int32()),
            "hashes": pa.array([_pack(np.diff(value[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
            "counts": pa.array([_pack(n[a:b].astype(np.uint32)) for _, a, b in rows], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for words in _steps(batches, {}):
            if shipped is None:
                found += [words.hash >> shift, words.pair[words.joined[:-1]] >> shift]
            else:
                found.append(words.triples(words.marked_pairs(shipped.value))[1] >> shift)
            size += len(words.data)
            if size >= BLOCK_BYTES:
                yield block(found)
                found, size = [], 0
        if found:
            yield block(found)
    return count


def _frequent_places(least: int):
    """The places in the bit map of all hashes of a part that were counted often enough."""
    def mark(counted: pa.Table) -> pa.Table:
        value, n = _merged([np.cumsum(_unpack(h.as_py(), np.uint64), dtype=np.uint64) for h in counted["hashes"]],
                           [_unpack(c.as_py(), np.uint32).astype(np.int64) for c in counted["counts"]])
        places = np.unique(value[n >= least] >> np.uint64(COUNTED_BITS - FILTER_BITS)).astype(np.uint32)
        packed = [_pack(np.diff(places, prepend=np.uint32(0)))] if len(places) else []
        return pa.table({"places": pa.array(packed, pa.binary())})
    return mark


def _possibly_frequent(texts: DataFrame, least: int) -> np.ndarray:
    """The bit map of words, pairs and triples whose hashes occur ``least`` times, of 2 ** FILTER_BITS bits."""
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits, shipped = np.zeros(1 << FILTER_BITS - 3, np.uint8), None
    for _ in ("words and pairs", "triples"):
        found = (texts.mapInArrow(frugal(_count_hashes(parts, shipped)), "part int, hashes binary, counts binary")
                 .groupBy("part").applyInArrow(_frequent_places(least), "places binary"))
        for row in found.collect():
            places = np.cumsum(_unpack(row["places"], np.uint32), dtype=np.uint32)
            np.bitwise_or.at(bits, places >> np.uint32(3), np.uint8(1) << (places & np.uint32(7)).astype(np.uint8))
        shipped = spark.sparkContext.broadcast(bits)
    return bits


def _count_suffixes(shipped, longest: int, parts: int):
    """Rows of (part, lang, suffixes, counts) for each block of texts, suffixes cut where they cannot be frequent.

    Words of a suffix are joined by spaces. A word that cannot be frequent itself
    begins an empty suffix.
    """
    def block(hashes: list[np.ndarray], known: dict[int, tuple[str, bytes]], cut: dict[str, int]) -> pa.RecordBatch:
        value, n = _merged(hashes, [np.ones(len(h), np.int64) for h in hashes])
        rows = {(0, lang): ([b""], [count]) for lang, count in cut.items()}
        for v, part, count in zip(value.tolist(), (value % np.uint64(parts)).tolist(), n.tolist()):
            lang, text = known[v]
            suffixes, counts = rows.setdefault((part, lang), ([], []))
            suffixes.append(b" ".join(text.lower().split()))
            counts.append(count)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part for part, _ in rows], pa.int32()),
            "lang": pa.array([lang for _, lang in rows], pa.string()),
            "suffixes": pa.array([s for s, _ in rows.values()], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
            "counts": pa.array([n for _, n in rows.values()], pa.list_(pa.int64()))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        known, hashes, cut, size = {}, [], {}, 0
        for words in _steps(batches, languages):
            names = list(languages)
            frequent = _marked(shipped.value, words.hash)
            for number, n in enumerate(np.bincount(words.language[~frequent]).tolist()):
                cut[names[number]] = cut.get(names[number], 0) + n
            begin = np.flatnonzero(frequent)
            pairs = words.marked_pairs(shipped.value)
            at, triples = words.triples(pairs)
            # Whether a word, the one before it and the next may be a frequent triple.
            follows = np.zeros(len(words.hash), bool)
            follows[at[_marked(shipped.value, triples)] + 1] = True
            last, suffix = begin.copy(), words.hash[begin]
            for length in range(longest - 1):
                longer = np.flatnonzero((follows if length else pairs)[last] & (last - begin == length))
                last[longer] += 1
                suffix[longer] = mix(suffix[longer] * np.uint64(BASE) + words.hash[last[longer]])
            distinct, first = np.unique(suffix, return_index=True)
            data = words.data.tobytes()
            for value, a, b, lang in zip(distinct.tolist(), words.start[begin[first]].tolist(),
                                         words.stop[last[first]].tolist(), words.language[begin[first]].tolist()):
                if value not in known:
                    known[value] = names[lang], data[a:b]
            hashes.append(suffix)
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block(hashes, known, cut)
                known, hashes, cut, size = {}, [], {}, 0
        if hashes:
            yield block(hashes, known, cut)
    return count


def _merge_suffixes(counted: pa.Table) -> pa.Table:
    """(lang, suffix, n) of all distinct suffixes of a part."""
    each = pc.list_value_length(counted["suffixes"]).to_numpy()
    flat = pa.table({"lang": counted["lang"].take(pa.array(np.repeat(np.arange(len(each)), each))),
                     "suffix": pc.list_flatten(counted["suffixes"]), "n": pc.list_flatten(counted["counts"])})
    return flat.group_by(["lang", "suffix"]).aggregate([("n", "sum")]).rename_columns(["lang", "suffix", "n"])


def _subtrees(least: int):
    """Counts of the nodes of a group's subtrees: frequent ones, and all above a lengthened prefix."""
    def build(leaves: pa.Table) -> pa.Table:
        nodes, path, totals, depth = [], [], [], 0

        def close(length: int) -> None:
            while len(path) > length:
                name, total = path.pop(), totals.pop()
                if path:
                    totals[-1] += total
                    if total >= least or len(path) < depth:
                        nodes.append((path[0], [*path[1:], name], total))

        # In sorted order a node's leaves are neighbours, so one path is open at a time.
        for lang, words, n, prefix in sorted(zip(*(leaves[c].to_pylist() for c in ("lang", "words", "n", "depth")))):
            branch = [lang, *words]
            shared = 0
            while shared < min(len(path), len(branch)) and path[shared] == branch[shared]:
                shared += 1
            close(shared)
            depth = prefix
            path += branch[shared:]
            totals += [0] * (len(path) - len(totals))
            totals[-1] += n
        close(0)
        return pa.table({"lang": pa.array([x[0] for x in nodes], pa.string()),
                         "words": pa.array([x[1] for x in nodes], pa.list_(pa.string())),
                         "n": pa.array([x[2] for x in nodes], pa.int64())})
    return build


def _prefix_groups(leaves: DataFrame, longest: int) -> DataFrame:
    """``leaves`` with the depth of their prefix and the group that its subtree belongs to.

    Prefixes are single words at first. One with more leaves than a group may
    hold is lengthened by a word, again and again.
    """
    leaves = leaves.withColumn("depth", F.lit(1))
    prefix = F.slice("words", 1, F.col("depth"))
    for depth in range(1, longest):
        heavy = (leaves.where(F.col("depth") == depth).groupBy("lang", prefix.alias("prefix")).count()
                 .where(F.col("count") > GROUP_LEAVES).select("lang", "prefix", F.lit(1).alias("more")))
        if heavy.isEmpty():
            break
        leaves = (leaves.withColumn("prefix", prefix).join(heavy, ["lang", "prefix"], "left")
                  .withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0))).drop("prefix", "more"))
    sizes = leaves.groupBy("lang", "depth", prefix.alias("prefix")).agg(F.count("*").alias("size"))
    shelves = max(1, leaves.count() // (64 * GROUP_LEAVES))
    before = (Window.partitionBy("shelf").orderBy("lang", "prefix", "depth")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    groups = (sizes.withColumn("shelf", F.pmod(F.xxhash64("lang", "prefix"), F.lit(shelves)))
              .withColumn("group", F.floor(F.sum("size").over(before) / GROUP_LEAVES)).drop("size"))
    return leaves.withColumn("prefix", prefix).join(groups, ["lang", "depth", "prefix"]).drop("prefix")


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, words, n) of all phrases of up to ``longest`` words with ``least`` occurrences or more.

    A row without words holds the number of all words of its language, however
    few. ``texts`` has the columns lang and text, neither with nulls.
    """
    spark = texts.sparkSession
    shipped = spark.sparkContext.broadcast(_possibly_frequent(texts, least))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = F.when(F.col("suffix") == "", F.array().cast("array<string>")).otherwise(F.split("suffix", " "))
    leaves = staged(texts.mapInArrow(frugal(_count_suffixes(shipped, longest, parts)),
                                     "part int, lang string, suffixes array<string>, counts array<long>")
                    .groupBy("part").applyInArrow(_merge_suffixes, "lang string, suffix string, n long")
                    .select("lang", words.alias("words"), "n"), "suffixes")
    nodes = (_prefix_groups(leaves.where(F.size("words") > 0), longest).groupBy("shelf", "group")
             .applyInArrow(_subtrees(least), "lang string, words array<string>, n long")
             .groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    roots = leaves.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.array().cast("array<string>").alias("words"), "n")
    return staged(nodes.unionByName(roots), "phrases")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, best: int = 2000) -> DataFrame:
    """The phrases of each language that occur most above chance (lang, text).

    Words end at spaces and tabs, and phrases do not cross line ends or any of
    ``.,;:!?``; A to Z count as a to z. For a phrase of 2 to ``longest`` words that
    occurs ``least`` times or more, each cut into two parts gives the ratio of its
    count to the one expected if the parts were independent, in thousandths and
    rounded down; the cut with the lowest ratio counts, the first of equal ones.
    Phrases that occur only inside one longer phrase are left out.

    Returns lang, rank, phrase, a (its count), l and r (the counts of its parts), n
    (all words of the language) and score: for each language the ``best`` rows by
    score, count and phrase. A null language is ``und``; null and empty texts have
    no words; repeated rows count as often as they occur. Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = phrase_counts(texts, longest, least)
    phrases = counts.where(F.size("words") > 0)
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def counted(part: str, into: str) -> DataFrame:
        return phrases.select("lang", F.col("words").alias(part), F.col("n").alias(into))

    def exact(*factors: Column) -> Column:
        product = F.lit(1).cast("decimal(38,0)")
        for factor in factors:
            product = product * factor.cast("decimal(19,0)")
        return product.cast("decimal(38,0)")

    cuts = (candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
            .withColumn("left", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("right", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
            .join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"])
            .join(counts.where(F.size("words") == 0).select("lang", "n"), "lang")
            .withColumn("over", exact(F.lit(1000), F.col("a"), F.col("n")))
            .withColumn("under", exact(F.col("l"), F.col("r")))
            .withColumn("score", F.expr("over div under")))
    scored = (cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "n", "cut.score", "cut.l", "cut.r"))
    # A longer phrase around this one need only be one word longer: shorter ones are no rarer.
    around = (candidates.where(F.size("words") > 2)
              .select("lang", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"),
                                                F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("a_around")))
    free = (scored.join(around, ["lang", "words"], "left")
            .where(F.col("a_around").isNull() | (F.col("a_around") < F.col("a")))
            .withColumn("phrase", F.array_join("words", " ")))

    def ranked(*groups: str) -> Column:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return F.row_number().over(order)

    # A language's candidates are first thinned out in many tasks.
    return (free.withColumn("share", F.pmod(F.xxhash64("words"), F.lit(64)))
            .withColumn("rank", ranked("lang", "share")).where(F.col("rank") <= best)
            .withColumn("rank", ranked("lang")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
