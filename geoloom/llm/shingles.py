"""Hashed word shingles of whole Arrow columns of text.

Words are runs of anything but ASCII white space, with A to Z in lower case.
Rolling sums over the bytes give every word's hash at once, and sums over
neighbouring words give the shingles, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is hashed alone.
STEP_BYTES = 1 << 17
#: Odd multipliers (public constants of 64-bit mixing functions).
BASE = 0x9E3779B97F4A7C15
MIX_A, MIX_B = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX_A)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX_B)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(BASE))


LETTERS = _letters()


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, as many as were asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, STEP_BYTES)
            steps = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def text_steps(texts: pa.Array, step_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text ends of consecutive texts, about ``step_bytes`` each time."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + step_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``words`` words.

    A text with fewer words is one shingle; without words it has none.
    """
    for data, ends in text_steps(texts, STEP_BYTES):
        n_docs = len(ends) - 1
        space = SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        closes = ~space
        closes[:-1] &= space[1:]
        inner = ends[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        begins[inner] = ~space[inner]
        closes[inner - 1] = ~space[inner - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(closes) + 1

        up, down = POWERS.upto(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * up[:len(data)])])
        word = mix((sums[stop] - sums[start]) * down[start])

        per_doc = np.searchsorted(start, ends)
        n_words = np.diff(per_doc)
        full = len(word) - words + 1
        doc = np.repeat(np.arange(n_docs), n_words)
        if full > 0:
            shingle = np.full(full, words, np.uint64)
            for j in range(words):
                shingle = shingle * np.uint64(BASE) + word[j:j + full]
            whole = doc[:full] == doc[words - 1:]
            shingle, owner = mix(shingle[whole]), doc[:full][whole]
        else:
            shingle, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        order = np.lexsort((shingle, owner))
        shingle, owner = shingle[order], owner[order]
        new = np.ones(len(shingle), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
        shingle, owner = shingle[new], owner[new]
        cut = np.searchsorted(owner, np.arange(n_docs + 1))
        for i in range(n_docs):
            if 0 < n_words[i] < words:
                short = np.full(1, n_words[i], np.uint64)
                for w in word[per_doc[i]:per_doc[i + 1]]:
                    short = short * np.uint64(BASE) + w
                yield mix(short)
            else:
                yield shingle[cut[i]:cut[i + 1]]
