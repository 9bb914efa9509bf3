"""How the tokens of two tokenizers line up over the same texts."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewire.llm.textblocks import blocks
from tidewire.session import materialize

#: Characters of aligned stretches that a worker remembers before it starts afresh.
REMEMBERED = 5_000_000
#: A single space between visible characters.  A byte-level token starts there,
#: and so does a piece, unless the vocabulary has pieces of several words.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
_BLOCK_BYTES = 2 << 20
_ZSTD = pa.Codec("zstd", compression_level=1)


class Strings:
    """Byte strings by number, for joining many of them at once."""

    def __init__(self, strings: list[bytes]):
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The joined strings, and where each starts (one more start than strings)."""
        sizes = self.sizes[numbers]
        starts = np.zeros(len(numbers) + 1, np.int64)
        np.cumsum(sizes, out=starts[1:])
        return self.bytes[np.arange(starts[-1]) + np.repeat(self.starts[numbers] - starts[:-1], sizes)].tobytes(), starts


class ByteLevelTokens:
    """Token ids by a byte-level BPE file of ``tokenizers``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
        spelled = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, number in vocabulary.items():
            spelled[number] = bytes(shown.get(c, 0) for c in token)
        self.strings = Strings(spelled)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [coded.ids for start in range(0, len(texts), 5_000)
                for coded in self.tokenizer.encode_batch_fast(texts[start:start + 5_000], add_special_tokens=False)]


class PieceTokens:
    """Token ids by a ``sentencepiece`` model, for texts that start with a space,
    which the model adds itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.strings = Strings([bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
                                for k, piece in enumerate(pieces)])
        self.single_words = not any(re.search("[^▁]▁", piece) for piece in pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([text[1:] for text in texts], num_threads=1)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of tokens that share a byte.

    Both tables have ``document`` and ``start``, in order, and cover the same
    bytes.  Each token's start finds the other side's token that covers it; of two
    tokens that overlap, one starts within the other, so both directions together
    give every pair, and pairs with equal starts twice.
    """
    a, b = a.assign(a=np.arange(len(a))), b.assign(b=np.arange(len(b)))
    covered_by_b = pd.merge_asof(a, b, on="start", by="document")
    covered_by_a = pd.merge_asof(b, a, on="start", by="document")
    again = a["start"].to_numpy()[covered_by_a["a"]] == covered_by_a["start"]
    covered_by_a = covered_by_a[~again]
    return np.concatenate([covered_by_b["a"], covered_by_a["a"]]), np.concatenate([covered_by_b["b"], covered_by_a["b"]])


class Aligner:
    """Aligns texts and remembers how the stretches met lately line up.

    No token of either side crosses the start of a stretch, so a text's tokens,
    groups and links are those of its stretches.
    """

    def __init__(self, byte_level_path: str, piece_path: str):
        self.sides = ByteLevelTokens(byte_level_path), PieceTokens(piece_path)
        # Each id twice per side: followed by a comma, and by what ends its part of a group.
        self.offset = 2 * len(self.sides[0].strings.sizes)
        self.printed = Strings([f"{k}{mark}".encode() for side, end in zip(self.sides, "|;")
                                for k in range(len(side.strings.sizes)) for mark in (",", end)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.counts = np.zeros((0, 4), np.int64)
        self.groups: list[bytes] = []
        self.links: list[bytes] = []

    def _learn(self, stretches: list[str]) -> None:
        """Align stretches not met lately.  One that a side cannot spell has a
        count of -1."""
        ids, sizes, fits = [], [], np.ones(len(stretches), bool)
        for side in self.sides:
            rows = side.encode(stretches)
            flat, n = np.array(array("i", chain.from_iterable(rows)), np.int64), np.array([len(row) for row in rows], np.int64)
            joined, starts = side.strings.join(flat)
            first = starts[np.concatenate([[0], np.cumsum(n)])].tolist()
            fits &= np.array([joined[low:high] == text.encode() for low, high, text in zip(first, first[1:], stretches)], bool)
            ids.append(flat)
            sizes.append(n)
        tables, ends = [], []
        for k, side in enumerate(self.sides):
            document = np.repeat(np.arange(len(stretches)), sizes[k])
            ids[k], document = ids[k][fits[document]], document[fits[document]]
            sizes[k] = sizes[k] * fits
            length = side.strings.sizes[ids[k]]
            ends.append(np.cumsum(length))
            tables.append(pd.DataFrame({"document": document, "start": ends[k] - length}))
        a, b = overlaps(*tables)
        document = tables[0]["document"].to_numpy()[a]
        linked = (ids[0][a] << 32 | ids[1][b])[np.argsort(document, kind="stable")].tobytes()
        n_links = np.bincount(document, minlength=len(stretches))

        shared = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(shared, end) for end in ends]
        closes = [np.isin(end, shared, assume_unique=True) for end in ends]
        printed = np.concatenate([2 * ids[0] + closes[0], self.offset + 2 * ids[1] + closes[1]])
        joined, starts = self.printed.join(printed[np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")])
        cuts = starts[np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])].tolist()
        n_groups = np.bincount(tables[0]["document"][closes[0]], minlength=len(stretches))

        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches))))
        self.characters += sum(map(len, stretches))
        counts = np.stack([sizes[0], sizes[1], n_groups, n_links], axis=1)
        self.counts = np.concatenate([self.counts, np.where(fits[:, None], counts, -1)])
        self.groups += [joined[low:high] for low, high in zip(cuts, cuts[1:])]
        cuts = (8 * np.concatenate([[0], np.cumsum(n_links)])).tolist()
        self.links += [linked[low:high] for low, high in zip(cuts, cuts[1:])]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Per text the numbers of tokens, groups and links and the groups' hash;
        for all texts the distinct linked id pairs, how often each is linked, and,
        packed, the place of every link's pair among them."""
        if self.characters > REMEMBERED:
            self.forget()
        if self.sides[1].single_words:
            cut = [_BETWEEN_WORDS.split(" " + text) if text else [] for text in texts]
        else:
            cut = [[" " + text] if text else [] for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        if new:
            self._learn(new)
        counts, hashes, links = np.zeros((len(texts), 4), np.int64), [""] * len(texts), []
        for k, stretches in enumerate(cut):
            own = list(map(self.known.__getitem__, stretches))
            found = self.counts[own]
            if own and found.min() >= 0:
                counts[k] = found.sum(axis=0)
                hashes[k] = hashlib.sha256(b"".join(map(self.groups.__getitem__, own))[:-1]).hexdigest()
                links.append(b"".join(map(self.links.__getitem__, own)))
        pairs, link, linked = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True, return_counts=True)
        return dict(zip(_COUNTS, counts.T)) | {"groups_sha256": hashes, "pairs": pairs, "linked": linked, "links": [_ZSTD.compress(link.astype(np.int32), asbytes=True)]}


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _row(values: pa.Array) -> pa.Array:
    """All values as the list of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _score(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of a block, with what its pairs are counted in all documents."""
    whole = {name: block.column(name).combine_chunks().flatten() for name in block.column_names if name != "block"}
    ends = np.concatenate([[0], np.cumsum(whole["n_links"].to_numpy())])
    links = np.frombuffer(_ZSTD.decompress(whole.pop("links")[0].as_py(), 4 * int(ends[-1]), asbytes=True), np.int32)
    place = pairs.column("place").to_numpy()
    for name in ("n_best", "count_sum"):
        values = np.zeros(len(place), np.int64)
        values[place] = pairs.column(name).to_numpy()
        total = np.concatenate([[0], np.cumsum(values[links])])
        whole[name] = pa.array(total[ends[1:]] - total[ends[:-1]])
    return pa.table(whole)


def align_tokens(docs: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Line up the tokens A of a byte-level BPE with the tokens B of a
    ``sentencepiece`` model over every whole text, with a space before it.

    Two tokens are linked where they share a byte.  Returns two tables:

    * per document ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` (stretches between
      places where both sides end a token), ``n_links``, ``groups_sha256`` (of the
      ids by group, as ``a,a|b;a|b,b``), ``n_best`` (links whose pair is the most
      frequent one of its B token) and ``count_sum`` (its links' pair counts added up);
    * per linked pair ``a``, ``b``, ``linked`` (links in all documents) and ``best``,
      which translates one vocabulary into the other.

    Each block of texts names its distinct pairs once, so a pair that is in every
    document meets the corpus counts in one row per block, not per link.

    A null or empty text has no tokens, and neither has one that either side
    cannot spell; its numbers are 0 and its hash is empty.  The vocabularies are by
    default those in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    sources = (byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model"))
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        aligner, number = Aligner(*sources), TaskContext.get().partitionId() << 32
        for block in blocks(batches, limit=_BLOCK_BYTES):
            found = aligner.align([text or "" for text in block.column("text").to_pylist()])
            columns = {"doc_id": _row(block.column("doc_id"))} | {name: _row(pa.array(values)) for name, values in found.items()}
            yield pa.RecordBatch.from_pydict({"block": pa.array([number])} | columns)
            number += 1

    per_document = f"doc_id array<{id_type}>, " + ", ".join(f"{name} array<long>" for name in _COUNTS) + ", groups_sha256 array<string>"
    aligned = materialize(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"block long, {per_document}, pairs array<long>, linked array<long>, links array<binary>"))
    named = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "linked")).alias("place", "pair")).select("block", "place", "pair.*")
    b = F.col("pairs").bitwiseAND(0xFFFFFFFF)
    counts = named.groupBy("pairs").agg(F.sum("linked").alias("linked"))
    counts = materialize(counts.withColumn("best", F.col("linked") == F.max("linked").over(Window.partitionBy(b))))
    placed = named.drop("linked").join(counts, "pairs").select(
        F.col("block").alias("home"), "place", F.col("best").cast("long").alias("n_best"), F.col("linked").alias("count_sum"))
    documents = aligned.drop("pairs", "linked").groupBy("block").cogroup(placed.groupBy("home")).applyInArrow(
        _score, f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in _COUNTS) + ", groups_sha256 string, n_best long, count_sum long")
    return documents, counts.select(F.shiftright("pairs", 32).cast("int").alias("a"), b.cast("int").alias("b"), "linked", "best")
