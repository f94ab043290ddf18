"""Personal data, and the terms that give it away.

Addresses, numbers and the like are found by pattern. Other words can reveal
them too: a name that the corpus hardly uses except in texts with one e-mail address
tells whose address it was, even where the address itself is gone. Of the texts with
a word, the share that holds the data gives the bits of information that are still
missing to name it once the word is known. Words that leave next to nothing open are
removed, words that leave little open are generalised, wherever they stand.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.llm.storage import staged
from geoloom.llm.workers import frugal, give_back_memory

#: A word must share so many different texts with the same data; near copies of one text count as one.
MIN_TEXTS = 2
#: Bits still missing to name the data, up to which a word is removed or generalised.
REMOVED_BITS, GENERALISED_BITS = 0.5, 1.0
#: Cells of the filter that tells words worth a closer look.
FILTER_CELLS = 1 << 20
#: Distinct words, or pairs of data and word, counted in a task before it passes them on.
COUNTED = 500_000

KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
#: What takes the place of a span.
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]",
                "removed": "", "generalised": "[TERM]"}
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the first digit of a run fails at its other digits too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind and place, in code points, the end exclusive."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each piece of personal data of a text, with the text's key."""
    for batch in batches:
        rows = [(text[start:end].lower(), key)
                for text, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for _, start, end in personal_spans(text or "")]
        yield pa.RecordBatch.from_pydict({"data": pa.array([r[0] for r in rows], pa.string()),
                                          "text_key": pa.array([r[1] for r in rows], pa.int64())})


def _sketch(words: list[str]) -> tuple[int, int]:
    """Two numbers that near copies nearly always share, at least one of them, and other texts hardly ever."""
    hashes = np.array([zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))], np.uint64)
    return int(hashes.min()), int((hashes * np.uint64(2654435761) % np.uint64(1 << 32)).min())


def _together(flags):
    """Counts texts by data and word, with the least and greatest sketches of the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: dict) -> pa.RecordBatch:
            columns = {"data": pa.array([d for d, _ in found], pa.string()),
                       "term": pa.array([t for _, t in found], pa.string())}
            return pa.RecordBatch.from_pydict(columns | {
                name: pa.array([v[i] for v in found.values()], pa.int64())
                for i, name in enumerate(("n", "low_a", "high_a", "low_b", "high_b"))})
        found: dict[tuple[str, str], tuple[int, ...]] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held = {text[start:end].lower() for _, start, end in personal_spans(text or "")}
                held = {d for d in held if flags.value[zlib.crc32(d.encode()) % FILTER_CELLS]}
                if not held:
                    continue
                words = WORD.findall(text.lower())
                a, b = _sketch(words)
                terms = set(words)
                for data in held:
                    for term in terms:
                        n, low_a, high_a, low_b, high_b = found.get((data, term), (0, a, a, b, b))
                        found[data, term] = (n + 1, min(low_a, a), max(high_a, a), min(low_b, b), max(high_b, b))
                    if len(found) > COUNTED:
                        yield rows(found)
                        found = {}
        yield rows(found)
    return count


def _once(keyed: DataFrame) -> DataFrame:
    """The different texts of (text, text_key) rows; only those that may be repeated are shuffled."""
    keyed = keyed.withColumn("cell", F.pmod("text_key", F.lit(FILTER_CELLS)))
    cells = staged(keyed.groupBy("text_key", "cell").count().where("count > 1").select("cell").distinct(),
                   "repeated-cells")
    repeated = keyed.join(F.broadcast(cells), "cell", "left_semi").dropDuplicates(["text_key"])
    single = keyed.join(F.broadcast(cells), "cell", "left_anti")
    return single.unionByName(staged(repeated, "repeated-texts")).drop("cell")


def _filter(terms: DataFrame, column: str = "term"):
    """A table of FILTER_CELLS flags, whatever the number of terms; equal cells let other words through."""
    cells = terms.select((F.crc32(column) % FILTER_CELLS).cast("int").alias("cell")).distinct().collect()
    flags = np.zeros(FILTER_CELLS, bool)
    flags[[r["cell"] for r in cells]] = True
    return terms.sparkSession.sparkContext.broadcast(flags)


def _counts(flags):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: Counter) -> pa.RecordBatch:
            kept = [(w, n) for w, n in found.items() if flags.value[zlib.crc32(w.encode()) % FILTER_CELLS]]
            return pa.RecordBatch.from_pydict({"term": pa.array([w for w, _ in kept], pa.string()),
                                               "n": pa.array([n for _, n in kept], pa.int64())})
        if not flags.value.any():
            return
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(set(WORD.findall((text.as_py() or "").lower())))
                if len(found) > COUNTED:
                    yield rows(found)
                    found = Counter()
        yield rows(found)
    return count


def revealing_terms(texts: DataFrame) -> DataFrame:
    """(term, kind, bits) of words that reveal personal data in ``texts``, one column of text.

    Equal texts count once.
    """
    keyed = texts.toDF("text").withColumn("text_key", F.xxhash64("text"))
    shared = staged(keyed.mapInArrow(frugal(_held), "data string, text_key long").distinct()
                    .groupBy("data").count().where(F.col("count") >= MIN_TEXTS).select("data"), "shared-data")
    flags = _filter(shared, "data")
    # Without shared data no text needs to be read again.
    once = _once(keyed if flags.value.any() else keyed.limit(0))
    pairs = once.select("text").mapInArrow(
        frugal(_together(flags)), "data string, term string, n long, low_a long, high_a long, low_b long, high_b long")
    near = staged(pairs.groupBy("data", "term")
                  .agg(F.sum("n").alias("together"), *[F.min(c).alias(c) for c in ("low_a", "low_b")],
                       *[F.max(c).alias(c) for c in ("high_a", "high_b")])
                  .where((F.col("together") >= MIN_TEXTS) & (F.col("low_a") < F.col("high_a"))
                         & (F.col("low_b") < F.col("high_b")))
                  .groupBy("term").agg(F.max("together").alias("together")), "near-terms")
    counts = (once.select("text").mapInArrow(frugal(_counts(_filter(near))), "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    bits = F.log2(F.col("n") / F.col("together"))
    return (near.join(counts, "term").withColumn("bits", bits).where(F.col("bits") <= GENERALISED_BITS)
            .select("term", F.when(F.col("bits") <= REMOVED_BITS, "removed").otherwise("generalised").alias("kind"),
                    "bits"))


def _places(flags):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if flags.value.any() else ():
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word in WORD.finditer(text.as_py() or ""):
                    term = word[0].lower()
                    if flags.value[zlib.crc32(term.encode()) % FILTER_CELLS]:
                        rows.append((key, term, *word.span()))
            yield pa.RecordBatch.from_pydict({
                name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(
                    [("text_key", pa.int64()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])})
    return place


@F.pandas_udf(SPANS)
def pattern_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column of the personal data that patterns find."""
    for texts in batches:
        yield texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t or "")])
    give_back_memory()


@F.pandas_udf(SPANS)
def all_spans(personal: pd.Series, terms: pd.Series) -> pd.Series:
    """Column of personal data followed by the terms outside it."""
    def one(found, more):
        outside = [t for t in (() if more is None else more)
                   if not any(t["start"] < p["end"] and p["start"] < t["end"] for p in found)]
        return [*found, *sorted(outside, key=lambda t: (KINDS.index(t["kind"]), t["start"]))]
    return pd.Series([one(p, t) for p, t in zip(personal, terms)], dtype=object)


def find_personal_data(rows: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``rows`` with ``spans``: personal data and revealing terms in the order of KINDS, then of place.

    Places are in code points, ends exclusive. Null and empty texts have an empty
    list. Terms inside personal data are not listed again. The spans of a text
    depend on it and the corpus only, so repeated rows get equal ones. Without
    ``keep_text`` the text is left out of the result. A column of ``rows`` named
    ``spans`` is replaced.
    """
    rows = rows.drop("spans")
    own = {c: f"_row_{i}" for i, c in enumerate(rows.columns)}
    named = rows.withColumnsRenamed(own).withColumn("text_key", F.xxhash64(own[text]))
    terms = staged(revealing_terms(named.select(own[text])), "revealing-terms")
    added = (named.select("text_key", own[text])
             .mapInArrow(frugal(_places(_filter(terms))), "text_key long, term string, start int, end int")
             .distinct().join(terms, "term").groupBy("text_key")
             .agg(F.collect_list(F.struct("kind", "start", "end")).alias("terms")))
    found = named.withColumn("personal", pattern_spans(own[text]))
    if not keep_text:
        found = found.drop(own.pop(text))
    return (found.join(added, "text_key", "left")
            .select(*[F.col(v).alias(c) for c, v in own.items()], all_spans("personal", "terms").alias("spans")))


@F.pandas_udf(T.StringType())
def redact(batches: Iterator[Tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Column of texts with every span replaced; overlapping spans become one, named for the first.

    Null texts stay null.
    """
    def one(text: str | None, found) -> str | None:
        if text is None or found is None or not len(found):
            return text
        parts, at = [], 0
        for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                parts += [text[at:span["start"]], REPLACEMENTS[span["kind"]]]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]])
    for texts, spans in batches:
        yield pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)
    give_back_memory()
