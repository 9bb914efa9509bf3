"""Byte-level byte-pair encoding and decoding with a given vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewire.llm.textblocks import blocks, list_column

#: Where a text is split before merging; white space is Unicode's, without the
#: separators 0x1C-0x1F that Python adds.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Stretches of text that a worker remembers before it starts afresh.
REMEMBERED = 200_000
_NONE = 1 << 62
_NO_TOKEN = 1 << 29
_TREE_CELLS = 1 << 19
_STRETCH = re.compile(r"(?= \S)")
_SPACE_BEFORE_BREAK = re.compile(r" [^\S ]")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines ``<base64 token> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger:
    """Merges many pieces at once, in lockstep.

    Leaf ``i`` of a piece's segment tree holds the rank and place of the pair
    that starts at byte ``i``, so its root names the next merge: the lowest
    rank, leftmost first.  A merge changes the pairs of its live neighbours
    only, which are three leaves and their paths to the root.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks.get(bytes([b]), _NO_TOKEN) for b in range(256)], np.int64)
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (_NONE, 0)], np.int64).T.copy()

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at] << 32 | place, _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as little-endian 32-bit integers."""
        result = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is None:
                by_width.setdefault(1 << (len(piece) + 1).bit_length(), []).append(k)
            else:
                result[k] = whole.to_bytes(4, "little")
        for width, members in by_width.items():
            step = max(1, _TREE_CELLS // width)
            for start in range(0, len(members), step):
                group = members[start:start + step]
                for k, ids in zip(group, self._lockstep([pieces[k] for k in group], width)):
                    result[k] = ids
        return result

    def _lockstep(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """``width``: a power of two with room for a piece's bytes and an empty
        place on either side."""
        sizes = np.array([len(p) for p in pieces])
        rows = np.repeat(np.arange(len(pieces)), sizes)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        ids = np.full((len(pieces), width), _NO_TOKEN, np.int64)
        ids[rows, places] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 1), (len(pieces), 1))
        before = np.tile(np.arange(-1, width - 1), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), _NONE, np.int64)
        tree[rows, width + places] = self._leaf(ids[rows, places], ids[rows, places + 1], places)
        low = width
        while low > 1:
            tree[:, low // 2:low] = np.minimum(tree[:, low:2 * low:2], tree[:, low + 1:2 * low:2])
            low //= 2
        open_rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(open_rows):
            root = tree[open_rows, 1]
            at = root & 0xFFFFFFFF
            gone = after[open_rows, at]
            end = after[open_rows, gone]
            left = before[open_rows, at]
            token = root >> 32
            ids[open_rows, at], ids[open_rows, gone] = token, _NO_TOKEN
            after[open_rows, at], before[open_rows, end] = end, at
            for leaf, value in ((gone, _NONE), (at, self._leaf(token, ids[open_rows, end], at)),
                                (left, self._leaf(ids[open_rows, left], token, left))):
                node = leaf + width
                tree[open_rows, node] = value
                while node[0] > 1:
                    value = np.minimum(value, tree[open_rows, node ^ 1])
                    node = node >> 1
                    tree[open_rows, node] = value
            open_rows = open_rows[tree[open_rows, 1] != _NONE]
        live = ids != _NO_TOKEN
        flat = ids[live].astype("<i4").tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        return (flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))


class Encoder:
    """Encodes texts, remembering the stretches and pieces met lately.

    A text is cut before each space that a visible character follows, since no
    piece crosses such a place; only stretches not met before are split by
    ``SPLIT`` and merged.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self.pieces: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian 32-bit integers."""
        if len(self.stretches) > REMEMBERED:
            self.pieces, self.stretches = {}, {}
        cut = [self._cut(text) for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.stretches))
        find = regex.compile(SPLIT).findall
        split = [find(stretch) for stretch in new]
        unknown = list(set(chain.from_iterable(split)).difference(self.pieces))
        self.pieces.update(zip(unknown, self.merger.merge([piece.encode() for piece in unknown])))
        self.stretches.update((stretch, b"".join(map(self.pieces.__getitem__, found))) for stretch, found in zip(new, split))
        return [b"".join(map(self.stretches.__getitem__, stretches)) for stretches in cut]

    @staticmethod
    def _cut(text: str) -> list[str]:
        if "  " in text or text[-1:].isspace() or _SPACE_BEFORE_BREAK.search(text):
            return _STRETCH.split(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _STRETCH.split(text)


class Speller:
    """The bytes of every token id, for decoding whole blocks at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray, rows: np.ndarray) -> pa.Array:
        """One binary value per row; ``rows`` has the start of each row's ids."""
        sizes = self.sizes[ids]
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], sizes)]
        offsets = ends[rows].astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def default_vocabulary() -> str:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text.

    Each match of ``SPLIT`` is merged separately and there are no special
    tokens.  A null or empty text has no ids.  All other columns stay; one
    named like ``ids_column`` is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(vocabulary or default_vocabulary())))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_column):
            rows = encoder.value.encode([text or "" for text in block.column(text_column).to_pylist()])
            starts = np.zeros(len(rows) + 1, np.int64)
            np.cumsum([len(r) // 4 for r in rows], out=starts[1:])
            yield block.append_column(ids_column, list_column(np.frombuffer(b"".join(rows), "<i4"), starts))

    docs = docs.drop(ids_column)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add(ids_column, T.ArrayType(T.IntegerType())))


def decode(tokens: DataFrame, vocabulary: str | None = None, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that every row's token ids stand for; null ids have none."""
    speller = tokens.sparkSession.sparkContext.broadcast(Speller(read_ranks(vocabulary or default_vocabulary())))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                block = batch.slice(start, 500)
                ids = block.column(ids_column)
                sizes = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                rows = np.zeros(len(sizes) + 1, np.int64)
                np.cumsum(sizes, out=rows[1:])
                yield block.append_column(bytes_column, speller.value.spell(ids.flatten().to_numpy(), rows))

    tokens = tokens.drop(bytes_column)
    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields]).add(bytes_column, "binary"))
