"""Document fingerprints: a Merkle tree over sections and paragraphs.

Sections end at blank lines and paragraphs at line ends; a paragraph's leaves are
runs of a few words. Every node's hash covers the hashes below it, so equal roots
mean equal texts and differing branches lead to the edits. The fingerprint is one
line of text: the root, then a short mark per leaf in the order of the tree, with
``,`` between paragraphs and ``;`` between sections.
"""

from __future__ import annotations

from base64 import urlsafe_b64encode
from collections import Counter
from hashlib import blake2b

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF_WORDS = 4
#: Characters of a leaf's mark: 24 bits.
MARK = 4


def _hash(parts: list[bytes]) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


def merkle_fingerprint(text: str | None) -> str:
    """The fingerprint of a text; null counts as empty, which has one empty leaf."""
    sections, marks = [], []
    for section in (text or "").split("\n\n"):
        paragraphs, lines = [], []
        for paragraph in section.split("\n"):
            words = paragraph.split(" ")
            leaves = [blake2b(" ".join(words[i:i + LEAF_WORDS]).encode(), digest_size=12).digest()
                      for i in range(0, len(words), LEAF_WORDS)]
            paragraphs.append(_hash(leaves))
            lines.append(b"".join([leaf[:3] for leaf in leaves]))
        sections.append(_hash(paragraphs))
        marks.append(b",".join(map(urlsafe_b64encode, lines)))
    return f"{_hash(sections).hex()}:{b';'.join(marks).decode()}"


def _paragraphs(fingerprint: str) -> list[str]:
    return fingerprint.partition(":")[2].replace(";", ",").split(",")


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common: 1 for equal texts, 0 for nothing shared."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    leaves = [Counter(p[i:i + MARK] for p in _paragraphs(f) for i in range(0, len(p), MARK)) for f in (a, b)]
    return 2 * (leaves[0] & leaves[1]).total() / (leaves[0].total() + leaves[1].total())


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``b`` whose branch does not occur in ``a``."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return []
    known = set(_paragraphs(a))
    return [i for i, branch in enumerate(_paragraphs(b)) if branch not in known]


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column of fingerprints of a column of texts."""
    return texts.map(merkle_fingerprint)


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column of the likeness of two columns of fingerprints."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)
