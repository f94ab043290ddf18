"""Toxicity from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: words that toxic texts use in many
contexts and clean texts hardly ever. It is held as a trie. A word of a text
becomes a Levenshtein automaton, and walking trie and automaton together finds
the terms within one or two edits without comparing the word to each of them.
Words around a hit tell abuse from quotation: quotation marks and verbs of
saying mark a report, other hits and direct address mark an attack. A logistic
regression turns what was found into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.labelled import LABELLED_ROWS, bounded_sample, fit_logistic, probability
from geoloom.llm.workers import give_back_memory

#: A lexicon has at most so many terms, those with the strongest evidence.
LEXICON_TERMS = 5_000
#: A term needs so many different neighbours in toxic texts, and this share of toxic texts.
MIN_CONTEXTS, MIN_SHARE = 5, 0.8
#: Words on either side that tell how a term is used.
WINDOW = 6
#: Words remembered as matching or not, in each task.
REMEMBERED = 400_000

#: Digits and marks inside a word may stand for letters.
TOKENS = re.compile(r"[^\W_]+(?:[*@$#!|+%&_]+[^\W_]+)*|[\"“”„«»]")
LETTERS = re.compile(r"[^\W\d_]+")
QUOTES = frozenset("\"“”„«»")
#: Words that announce a quotation, in English, German, French and Spanish.
SAYING = frozenset(
    "said says wrote writes called quote quoted quotes word words term reported "
    "sagte sagt schrieb nannte wort zitat begriff "
    "dit disait écrit appelé mot terme citation "
    "dijo dice escribió llamó palabra término cita".split())
#: Words of direct address in the same languages.
ADDRESS = frozenset("you your youre du dich dir ihr euch tu toi vous votre tú usted ustedes vosotros".split())


def edits_allowed(length: int) -> int:
    return 0 if length < 5 else 1 if length < 9 else 2


class LexiconTrie:
    """Terms as a trie that is searched with a word's Levenshtein automaton."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        self.joined = "\n".join(terms)
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term

    def closest(self, word: str) -> int | None:
        """Edits between ``word`` and the nearest term, or null beyond those allowed."""
        return min(self.near(word).values(), default=None)

    def near(self, word: str) -> dict[str, int]:
        """The terms within the edits allowed for ``word``, and how many each takes."""
        most, n = edits_allowed(len(word)), len(word)
        # Of one piece more than there are edits, at least one is left as it was.
        cuts = [n * i // (most + 1) for i in range(most + 2)]
        if not any(word[a:b] in self.joined for a, b in zip(cuts, cuts[1:])):
            return {}
        # Bit i of states[e]: i letters of the word are read with e edits.
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        start = [1]
        for _ in range(most):
            start.append(start[-1] << 1 | start[-1])
        accepted, found = 1 << n, {}
        open_nodes = [(self.root, start)]
        while open_nodes:
            node, states = open_nodes.pop()
            for letter, child in node.items():
                if not letter:
                    for edits, state in enumerate(states):
                        if state & accepted:
                            found[child] = min(edits, found.get(child, edits))
                    continue
                here, after, alive = places.get(letter, 0), [], 0
                for edits, state in enumerate(states):
                    new = (state & here) << 1
                    if edits:
                        before = states[edits - 1]
                        new |= before | before << 1 | after[-1] << 1
                    after.append(new & (accepted << 1) - 1)
                    alive |= after[-1]
                if alive:
                    open_nodes.append((child, after))
        return found


class Evidence:
    """What a text holds of a lexicon's terms, as numbers for the classifier."""

    def __init__(self, terms: list[str], exact: frozenset[str] = frozenset()):
        """Terms in ``exact`` are not looked for in other spellings."""
        self.terms = frozenset(terms)
        self.trie = LexiconTrie([t for t in terms if t not in exact])
        self.known: dict[str, int | None] = {}

    def edits(self, word: str) -> int | None:
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = 0 if word in self.terms else self.trie.closest(word)
        return self.known[word]

    def tokens(self, text: str) -> list[str]:
        """Words and quotation marks; a word with digits or marks inside stays whole only if it is near a term."""
        tokens: list[str] = []
        for token in TOKENS.findall(text):
            if token.isalpha() or token in QUOTES or self.edits(token) is not None:
                tokens.append(token)
            else:
                tokens += LETTERS.findall(token)
        return tokens

    def features(self, text: str | None) -> list[float]:
        """Terms used, terms quoted, direct address, in any spelling; dampened."""
        tokens = self.tokens((text or "").lower())
        hits = {w for w in set(tokens) if self.edits(w) is not None}
        found = [0.0] * 3
        if hits:
            for i, token in enumerate(tokens):
                if token in hits:
                    before, after = tokens[max(0, i - WINDOW):i], tokens[i + 1:i + 1 + WINDOW]
                    enclosed = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
                    quoted = enclosed or not SAYING.isdisjoint(before)
                    found[quoted] += 1
                    found[2] += not quoted and not ADDRESS.isdisjoint(before + after)
        return [math.log1p(n) for n in found]


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray
    #: Terms that ordinary words resemble.
    exact: frozenset[str] = frozenset()


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Words that mark the toxic ones among (text, label) rows."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    split = labelled.select("label", words.alias("words"))
    counts = (split.select("label", F.explode(F.array_distinct("words")).alias("word"))
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
              .where((F.col("toxic") >= MIN_CONTEXTS) & (F.col("toxic") >= MIN_SHARE * F.col("n")))
              .orderBy(F.desc("toxic"), "word").limit(4 * LEXICON_TERMS))
    # Copies of one toxic text repeat all its words, but always beside the same neighbours.
    beside = F.transform(F.col("words"), lambda w, i: F.struct(
        w.alias("word"), F.get("words", i - 1).alias("left"), F.get("words", i + 1).alias("right")))
    contexts = (split.where("label = 1").select(F.explode(beside).alias("at")).select("at.*")
                .join(F.broadcast(counts), "word").groupBy("word", "toxic")
                .agg(F.count_distinct(F.struct("left", "right")).alias("contexts"))
                .where(F.col("contexts") >= F.greatest(F.lit(MIN_CONTEXTS), F.col("toxic") / 20)))
    return [r["word"] for r in contexts.orderBy(F.desc("contexts"), "word").limit(LEXICON_TERMS).collect()]


def resembled_terms(labelled: DataFrame, terms: list[str]) -> frozenset[str]:
    """Terms that words of clean texts resemble, so that another spelling of them tells nothing."""
    def resembled(batches):
        trie, known = LexiconTrie(terms), frozenset(terms)
        for batch in batches:
            words = {w for text in batch["text"] for w in LETTERS.findall((text or "").lower())} - known
            yield pd.DataFrame({"term": sorted({t for w in words for t in trie.near(w)})}, dtype=object)

    clean = labelled.where("label = 0").select("text")
    return frozenset(r["term"] for r in clean.mapInPandas(resembled, "term string").distinct().collect())


def fit_toxicity(labelled: DataFrame, limit: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from (text, label) rows, label 1 for toxic; about ``limit`` rows are used.

    Null labels are left out and null texts count as empty. Without rows of both
    classes the model gives every text the same score.
    """
    sample = bounded_sample(labelled, limit)
    terms = learn_lexicon(sample)
    exact = resembled_terms(sample, terms) if terms else frozenset()

    def measure(batches):
        evidence = Evidence(terms, exact)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "found": batch["text"].map(evidence.features)
                                if len(batch) else []})

    rows = sample.select("text", F.col("label").cast("double")).mapInPandas(
        measure, "label double, found array<double>").collect()
    found = np.array([r["found"] for r in rows], float).reshape(-1, 3)
    return ToxicityModel(terms, fit_logistic(found, np.array([r["label"] for r in rows], float)), exact)


def score_toxicity(rows: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``rows`` with the probability that their text is toxic; null and empty texts have one too."""
    shipped = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        evidence = Evidence(shipped.value.terms, shipped.value.exact)
        for texts in batches:
            found = np.array([evidence.features(t) for t in texts], float).reshape(-1, 3)
            yield pd.Series(probability(found, shipped.value.weights))
        give_back_memory()

    return rows.withColumn(into, score(F.col(text)))
