"""Byte-level BPE over a corpus: every distinct word is encoded once.

A word here is one match of the split pattern. Blocks of documents replace
their words by positions in a list of the block's distinct words. Those lists
are dealt out by word over the cluster, so equal words of all blocks meet in one
task and are merged once; the token ids travel back to the blocks, where the
positions put the documents together again. What is shuffled is one entry per
distinct word and block instead of one per occurrence.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geoloom.llm.shingles import POWERS, mix, text_steps
from geoloom.llm.workers import frugal

#: The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose words share one list of distinct words.
BLOCK_BYTES = 6_000_000
#: Bytes of text that are hashed at once; a longer text is hashed alone.
STEP_BYTES = 1 << 17
#: Longer words are merged by way of a heap.
SCANNED_BYTES = 200
#: Documents are put together in steps of about so many words.
STEP_WORDS = 100_000
#: Stands for the rank of bytes that are no token; above every id.
NO_RANK = 1 << 32

#: A hash value of every byte.
BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _among(codes: list[int]) -> np.ndarray:
    among = np.zeros(256, bool)
    among[codes] = True
    return among


#: 1 for ASCII letters, 2 for ASCII marks without the apostrophe, which can begin a word of letters.
KINDS = np.array([1 if chr(b).isalpha() else 2 if 32 < b < 127 and not chr(b).isdigit() and b != 39 else 0
                  for b in range(128)] + [0] * 128, np.uint8)
#: First, last but one and last bytes of white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+3000.
WIDE_SPACE_BEGINS = _among([0xC2, 0xE1, 0xE2, 0xE3])
WIDE_SPACE_MIDDLES = _among([0xC2, 0x9A, 0x80, 0x81])
WIDE_SPACE_ENDS = _among([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: join the neighbours of lowest rank until none has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SCANNED_BYTES:
        return _merge_long_word(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
    while pairs:
        best = min(pairs)
        if best == NO_RANK:
            break
        i = pairs.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i > 0:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
    return [ranks[p] for p in parts]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges, found in a heap of pairs, so that time grows with the length and its logarithm.

    A part lies from its begin to ``end[begin]``; ``before`` holds the begin of the part to its left.
    """
    end = list(range(1, len(word) + 1))
    before = list(range(-1, len(word)))
    heap = []

    def offer(left: int) -> None:
        """Put the pair of the part at ``left`` and the next one on the heap."""
        middle = end[left]
        if middle < len(word):
            rank = ranks.get(word[left:end[middle]])
            if rank is not None:
                heappush(heap, (rank, left, middle, end[middle]))

    for i in range(len(word)):
        offer(i)
    while heap:
        _, left, middle, right = heappop(heap)
        # Pairs of parts that have been merged since are out of date.
        if end[left] == middle and end[middle] == right:
            end[left], end[middle] = right, 0
            if right < len(word):
                before[right] = left
            offer(left)
            if left > 0:
                offer(before[left])
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def _breaks(data: np.ndarray) -> np.ndarray:
    """Places where the split pattern begins a word whatever lies around, so that texts can be cut there.

    These are a single space or line feed between other characters, the character
    after such a line feed, and changes between ASCII letters and marks. Bytes that
    could be white space beyond ASCII, and apostrophes, make no break.
    """
    at = np.flatnonzero((data[1:-1] == 32) | (data[1:-1] == 10)) + 1
    before, after, earlier = data[at - 1], data[at + 1], data[np.maximum(at - 2, 0)]
    wide = WIDE_SPACE_ENDS[before] & WIDE_SPACE_MIDDLES[earlier]
    at = at[(before > 32) & ~wide & (after > 32) & ~WIDE_SPACE_BEGINS[after]]
    kind = KINDS[data]
    changes = np.flatnonzero(kind[:-1] + kind[1:] == 3) + 1
    return np.concatenate([at, at[data[at] == 10] + 1, changes])


class Pieces:
    """The texts of a block in pieces, each distinct piece split into words once."""

    def __init__(self, texts: pa.Array, pattern: str):
        begins, sizes, hashes, letters, n_pieces = [], [], [], [], []
        self.data = np.concatenate([data for data, _ in text_steps(texts, STEP_BYTES)] or [np.zeros(0, np.uint8)])
        done = 0
        for data, ends in text_steps(texts, STEP_BYTES):
            # Every text begins a piece of its own.
            begins_piece = np.zeros(len(data) + 1, bool)
            begins_piece[_breaks(data)] = begins_piece[ends[:-1]] = True
            start = np.flatnonzero(begins_piece[:-1])
            stop = np.append(start[1:], len(data)) if len(start) else start
            up, down = POWERS.upto(len(data) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[:len(data)])])
            hashes.append(mix((sums[stop] - sums[start]) * down[start]))
            begins.append((start + done).astype(np.int32))
            sizes.append((stop - start).astype(np.int32))
            letters.append(np.add.reduceat(KINDS[data] == 1, start, dtype=np.int32) if len(start) else start)
            n_pieces.append(np.diff(np.searchsorted(start, ends)))
            done += len(data)
        begin, size, letters, found = (np.concatenate(x) if x else np.zeros(0, np.int64)
                                       for x in (begins, sizes, letters, hashes))
        _, first, self.piece = np.unique(found, return_index=True, return_inverse=True)
        self.piece = self.piece.astype(np.int32)
        del found, hashes
        if not self._alike(begin[first], size[first], size):
            # Different pieces share a hash: compare the pieces themselves.
            pieces = [self.data[a:a + n].tobytes() for a, n in zip(begin.tolist(), size.tolist())]
            _, first, self.piece = np.unique(np.array(pieces, object), return_index=True, return_inverse=True)
        self.n_pieces = np.concatenate(n_pieces) if n_pieces else np.zeros(0, np.int64)

        text, begin, size = self.data.tobytes(), begin[first], size[first]
        # ASCII letters after at most one space are one word.
        plain = letters[first] == size - (self.data[begin] == 32)
        words = [text[a:b] for a, b in zip(begin[plain].tolist(), (begin + size)[plain].tolist())]
        known = dict(zip(words, range(len(words))))
        split, places, sizes = regex.compile(pattern).findall, [], []
        for a, b in zip(begin[~plain].tolist(), (begin + size)[~plain].tolist()):
            found = split(text[a:b].decode())
            sizes.append(len(found))
            for word in found:
                places.append(known.setdefault(word.encode(), len(known)))
        self.words = list(known)
        #: Where the words of each distinct piece stand in ``places``, and how many they are.
        self.places = np.concatenate([np.arange(len(words), dtype=np.uint32), np.array(places, np.uint32)])
        self.sizes = np.ones(len(first), np.int64)
        self.sizes[~plain] = sizes
        self.begins = np.empty(len(first), np.int64)
        self.begins[plain] = np.arange(len(words))
        self.begins[~plain] = len(words) + np.cumsum(self.sizes[~plain]) - self.sizes[~plain]

    def _alike(self, first: np.ndarray, first_size: np.ndarray, size: np.ndarray) -> bool:
        """Whether every piece has the bytes of the first one with its hash."""
        if not np.array_equal(first_size[self.piece], size):
            return False
        ends = np.concatenate([[0], np.cumsum(size)])
        steps = range(0, len(size), STEP_BYTES // 8)
        return all(np.array_equal(_gather(self.data, first[self.piece[i:i + steps.step]], size[i:i + steps.step]),
                                  self.data[ends[i]:ends[min(i + steps.step, len(size))]]) for i in steps)

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word of the block as its position in ``words``, and the number of words of each text."""
        size = self.sizes[self.piece]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(self.n_pieces)])]
        return _gather(self.places, self.begins[self.piece], size), np.diff(ends)


def _blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.Table]:
    """The rows in blocks that end with the text that fills BLOCK_BYTES."""
    rows, size = [], 0
    for batch in batches:
        begin = 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
            size += n
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches([*rows, batch.slice(begin, i + 1 - begin)])
                rows, size, begin = [], 0, i + 1
        if begin < batch.num_rows:
            rows.append(batch.slice(begin))
    if rows:
        yield pa.Table.from_batches(rows)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes that compress well: low and high bytes apart."""
    planes = np.ascontiguousarray(values, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _block_id(words: list[bytes]) -> int:
    """Both passes over the documents know a block by its words."""
    joined = b"\0".join(words)
    return zlib.crc32(joined) << 31 | zlib.adler32(joined) >> 1


def _deal_words(text: str, pattern: str, groups: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, text):
            words = Pieces(rows[text].combine_chunks(), pattern).words
            group = np.fromiter((zlib.crc32(w) % groups for w in words), np.int32, len(words))
            order = np.argsort(group, kind="stable")
            met, begins = np.unique(group[order], return_index=True)
            parts = [p for p in np.split(order, begins[1:]) if len(p)]
            yield pa.RecordBatch.from_pydict({
                "word_group": pa.array(met, pa.int32()),
                "block": pa.array([_block_id(words)] * len(parts), pa.int64()),
                # Steps between places are small numbers.
                "places": pa.array([_pack(np.diff(p, prepend=0)) for p in parts], pa.binary()),
                "sizes": pa.array([_pack([len(words[i]) for i in p]) for p in parts], pa.binary()),
                "words": pa.array([b"".join([words[i] for i in p]) for p in parts], pa.binary())})
    return deal


def _encode_words(ranks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            sizes, ids = [], []
            for lengths, joined in zip(batch.column("sizes"), batch.column("words")):
                joined, at, found = joined.as_py(), 0, []
                for n in _unpack(lengths.as_py()).tolist():
                    word = joined[at:at + n]
                    at += n
                    if word not in known:
                        known[word] = merge_word(word, ranks.value)
                    found.append(known[word])
                sizes.append(_pack([len(f) for f in found]))
                ids.append(_pack(list(chain.from_iterable(found))))
            yield pa.RecordBatch.from_pydict({
                "block": batch.column("block"), "places": batch.column("places"),
                "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})
    return encode


def _pack_documents(text: str, pattern: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, text):
            pieces = Pieces(rows[text].combine_chunks(), pattern)
            places, sizes = pieces.positions()
            kept = rows.drop_columns([text])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, kept.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(kept)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([_block_id(pieces.words)], pa.int64()),
                "n_words": pa.array([len(pieces.words)], pa.int64()),
                "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                "sizes": pa.array([_pack(sizes)], pa.binary()),
                "places": pa.array([_pack(places)], pa.binary())})
    return pack


def _gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``begins`` and are ``sizes`` long, joined."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(begins - (ends - sizes), sizes)]


def _join_ids(schema: pa.Schema):
    def join(documents: pa.Table, encoded: pa.Table) -> pa.Table:
        out = []
        for block in documents.to_pylist():
            # Ids of the block's distinct words, one run per word.
            size = np.zeros(block["n_words"], np.int64)
            begin = np.zeros(block["n_words"], np.int64)
            ids, at, met = [], 0, np.zeros(block["n_words"], bool)
            for part in range(encoded.num_rows):
                place = np.cumsum(_unpack(encoded["places"][part].as_py()).astype(np.int64))
                sizes = _unpack(encoded["sizes"][part].as_py()).astype(np.int64)
                ids.append(_unpack(encoded["ids"][part].as_py()))
                size[place], begin[place], met[place] = sizes, at + np.cumsum(sizes) - sizes, True
                at += len(ids[-1])
            if not met.all():
                raise RuntimeError("the rows to encode came in another order when they were read again")
            ids = np.concatenate(ids) if ids else np.zeros(0, np.uint32)

            words = _unpack(block["places"])
            ends = np.concatenate([[0], np.cumsum(_unpack(block["sizes"]).astype(np.int64))])
            rows = pa.ipc.open_stream(block["rows"]).read_all()
            texts, first = [], 0
            while first < rows.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + STEP_WORDS, "right")) - 1)
                last = min(last, rows.num_rows)
                step = words[ends[first]:ends[last]]
                joined = _gather(ids, begin[step], size[step]).astype("<u4").tobytes()
                cut = np.concatenate([[0], np.cumsum(size[step])])[ends[first:last + 1] - ends[first]] * 4
                texts += [joined[a:b] for a, b in zip(cut.tolist(), cut[1:].tolist())]
                first = last
            out.append(rows.append_column("token_ids", pa.array(texts, pa.binary())).cast(schema))
        return pa.concat_tables(out) if out else schema.empty_table()
    return join


def encode(rows: DataFrame, ranks: dict[bytes, int], text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``rows`` with ``token_ids`` instead of ``text``: ids as little-endian unsigned 32-bit integers.

    Every match of ``pattern`` is encoded separately, without special tokens.
    Null and empty texts have no tokens. A column of ``rows`` named
    ``token_ids`` is replaced. The documents are read twice, so ``rows`` must come
    in the same order each time, as they do from files; if not, the job fails.
    """
    rows = rows.drop("token_ids")
    own = {c: f"_row_{i}" for i, c in enumerate(rows.columns)}
    named, column = rows.withColumnsRenamed(own), own[text]
    spark = rows.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shipped = spark.sparkContext.broadcast(ranks)

    encoded = (named.select(column)
               .mapInArrow(frugal(_deal_words(column, pattern, groups)),
                           "word_group int, block long, places binary, sizes binary, words binary")
               .repartition(groups, "word_group")
               .mapInArrow(frugal(_encode_words(shipped)), "block long, places binary, sizes binary, ids binary"))
    packed = named.mapInArrow(frugal(_pack_documents(column, pattern)),
                              "block long, n_words long, rows binary, sizes binary, places binary")
    kept = [f for f in named.schema if f.name != column]
    schema = T.StructType([*kept, T.StructField("token_ids", T.BinaryType())])
    joined = (packed.groupBy("block").cogroup(encoded.groupBy("block"))
              .applyInArrow(_join_ids(to_arrow_schema(schema)), schema))
    return joined.select(*[F.col(v).alias(c) for c, v in own.items() if c != text], "token_ids")


def decode(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``rows`` with ``decoded``, the bytes of their ``token_ids`` joined.

    The vocabulary goes to every task as a table of token bytes; its size is that
    of the rank file, whatever the corpus. Null ids decode to no bytes.
    """
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = rows.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64)))

    @F.pandas_udf("binary")
    def join_bytes(ids):
        values, sizes = table.value
        begins = np.cumsum(sizes) - sizes

        def one(packed):
            picked = np.frombuffer(packed or b"", "<u4")
            return _gather(values, begins[picked], sizes[picked]).tobytes()
        return ids.map(one)

    return rows.withColumn("decoded", join_bytes("token_ids"))
