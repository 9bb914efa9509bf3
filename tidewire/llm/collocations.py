"""Word pairs and triples that stand together more often than their parts
would suggest, mined shard by shard."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.shingles import mix, word_hashes, word_spans
from tidewire.llm.textblocks import blocks, utf8
from tidewire.session import materialize

SUPPORT = 10
#: A phrase is dropped if one that holds it occurs at least this often, in percent of it.
COVERED_PERCENT = 50
UNKNOWN = "und"
LONGEST = 3
#: Text that makes up one shard.
SHARD_BYTES = 6 << 20
#: Text of a shard that is hashed at once.
_READ_BYTES = 1 << 20
#: Local counts that one part of the union holds, by bytes of text.
_PART_BYTES = 8 << 20
#: Size of the filter that the second pass carries, whatever the size of the corpus.
FILTER_BITS = 27

_ZSTD = pa.Codec("zstd", compression_level=1)
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True
_PLACE = mix(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def phrases(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(hash, first word)`` of every run of one word within a piece, then of two
    words, up to ``LONGEST``.  ``seeds`` tell the documents' languages apart."""
    hashes, first = word_hashes(data, offsets, _BETWEEN)
    starts, _, _ = word_spans(data, offsets, _BETWEEN)
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    # Words of one piece share their document and the number of breaks before them.
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts).astype(np.int32) + owner
    del starts
    total = seeds[owner]
    for size in range(1, min(LONGEST, len(hashes)) + 1):
        last = hashes[size - 1:]
        total = total[:len(last)] + last * _PLACE[size - 1]
        at = np.flatnonzero((piece[size - 1:] == piece[:len(last)]) & (owner[size - 1:] == owner[:len(last)]))
        yield mix(total[at] + np.uint64(size)), at.astype(np.int32)


def _all_hashes(shard: pa.RecordBatch) -> np.ndarray:
    """The sorted hashes of all phrases of a shard.  A few documents are read at a time,
    so the words' places and hashes are held for those only."""
    every = [np.zeros(0, np.uint64)]
    for block in blocks([shard], limit=_READ_BYTES):
        every += (own for own, _ in phrases(*utf8(block.column("text")), _seeds(block.column("lang").to_pylist())))
    joined = np.concatenate(every)
    every.clear()
    joined.sort()
    return joined


def _pack(hashes: np.ndarray) -> bytes:
    """Ascending 32-bit hashes as compressed gaps, bytes of equal weight together."""
    return _ZSTD.compress(np.diff(hashes, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    gaps = np.frombuffer(_ZSTD.decompress(packed, 4 * size, asbytes=True), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view(np.uint32).ravel(), dtype=np.uint32)


def _seeds(languages: list[str]) -> np.ndarray:
    seed = {name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in set(languages)}
    return np.array([seed[name] for name in languages], np.uint64)


def _local_phrases(total_bytes: int, part_bits: int):
    """The hashes of each shard's locally frequent phrases, packed by part.

    A shard with a share of the text needs that share of the support, rounded up,
    so a phrase that reaches the support in all shards together reaches the local
    one in some shard.  Counts are given from there on, and ``below`` is what an
    unreported phrase may still have.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=SHARD_BYTES):
            size = len(utf8(block.column("text"))[0])
            below = max(math.ceil(SUPPORT * size / max(total_bytes, 1)), 1) - 1
            every = _all_hashes(block)
            first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[:len(every)]).astype(np.int32)
            counts = np.diff(first, append=np.int32(len(every)))
            often = counts > below
            hashes = every[first[often]]
            del every, first
            counts = np.minimum(counts[often] - below, SUPPORT).astype(np.uint8)
            cuts = [*np.searchsorted(hashes, np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)).tolist(), len(hashes)]
            within = (hashes >> np.uint64(32 - part_bits)).astype(np.uint32)
            rows = [(k, _pack(within[a:b]), counts[a:b].tobytes(), below) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a or below]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.int64()))],
                                                 ["part", "hashes", "counts", "below"])

    return run


def _union(part_bits: int):
    """A part's slice of the filter: a bit for every hash that may reach the support."""
    bits = FILTER_BITS - part_bits

    def run(table: pa.Table) -> pa.Table:
        own = table.column("counts").to_pylist()
        hashes = np.concatenate([_unpack(packed, len(counts)) for packed, counts in zip(table.column("hashes").to_pylist(), own)])
        counts = np.frombuffer(b"".join(own), np.uint8)
        missing = SUPPORT - sum(table.column("below").to_pylist())
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        total = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else first
        marks = np.zeros(1 << bits, bool)
        marks[hashes[first][total >= missing] >> np.uint32(32 - bits)] = True
        return pa.table({"part": table.column("part")[:1], "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()])})

    return run


def _exact_counts(shared):
    """Text and local count of every phrase that the filter lets through, and the
    number of all words of a language as that of a null phrase."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(shared.value, np.uint8)
        for block in blocks(batches, limit=SHARD_BYTES):
            data, offsets = utf8(block.column("text"))
            languages = block.column("lang").to_pylist()
            passed = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64))]
            for size, (hashes, word) in enumerate(phrases(data, offsets, _seeds(languages)), 1):
                place = hashes >> np.uint64(64 - FILTER_BITS)
                hit = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                _, chosen, counts = np.unique(hashes[hit], return_index=True, return_counts=True)
                passed.append((word[hit][chosen], np.full(len(chosen), size, np.int32), counts))
            word, size, counts = (np.concatenate(column) for column in zip(*passed))
            starts, ends, first = word_spans(data, offsets, _BETWEEN)
            owner = (np.searchsorted(first, word, side="right") - 1).tolist()
            text = data.tobytes().lower()  # of bytes, so A-Z only
            found = [b" ".join(text[low:high].split()).decode() for low, high in zip(starts[word].tolist(), ends[word + size - 1].tolist())]
            words: dict[str, int] = {}
            for name, n in zip(languages, np.diff(first).tolist()):
                words[name] = words.get(name, 0) + n
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages[k] for k in owner] + list(words), pa.string()), pa.array(found + [None] * len(words), pa.string()),
                 pa.array(np.append(size, [0] * len(words)).astype(np.int32)), pa.array(np.append(counts, list(words.values())).astype(np.int64))],
                ["lang", "phrase", "size", "found"])

    return run


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """``(lang, phrase, size, found)`` of ``docs(lang, text)``: the exact count of
    every phrase of one to ``LONGEST`` words that occurs ``SUPPORT`` times in its
    language, and the number of all its words beside a null phrase.

    The first pass mines every shard completely at its share of the support; the
    union of what is frequent somewhere becomes a filter of fixed size.  The
    second pass counts all that passes the filter.  Where a corpus has more
    frequent phrases than the filter has bits, more passes and is counted, so the
    result stays exact.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(max(math.ceil(total / _PART_BYTES), 16) - 1, 1 << 20).bit_length()
    local = docs.mapInArrow(_local_phrases(total, part_bits), "part int, hashes binary, counts binary, below long")
    marks = bytearray(1 << FILTER_BITS - 3)
    width = len(marks) >> part_bits
    for row in local.groupBy("part").applyInArrow(_union(part_bits), "part int, marks binary").toLocalIterator():
        marks[row.part * width:(row.part + 1) * width] = row.marks
    counted = docs.mapInArrow(_exact_counts(docs.sparkSession.sparkContext.broadcast(bytes(marks))),
                              "lang string, phrase string, size int, found long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("found").alias("found")).filter(F.col("phrase").isNull() | (F.col("found") >= SUPPORT))


def _runs(least: str, most: str):
    """SQL: all runs of a phrase's words whose length lies in the given range."""
    return F.expr(f"""transform(flatten(transform(sequence({least}, {most}), n -> transform(sequence(1, size - n + 1), k -> struct(n, k)))),
                                x -> array_join(slice(split(phrase, ' '), x.k, x.n), ' '))""")


def collocations(docs: DataFrame, top: int = 2_000, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``LONGEST`` words of each language, by how
    much more often they occur than their parts.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; phrases are
    runs of words within a piece.  One of at least ``SUPPORT`` occurrences ``a`` is
    cut into two parts, which occur ``l`` and ``r`` times, and scores
    ``floor(1000000 * a * a / (l * r))`` at its lowest-scoring cut, the earliest of
    equals.  A phrase inside a longer candidate that occurs at least half as often
    is dropped.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``; ties go to the larger ``a``, then to the phrase that
    comes first in byte order.  A null text has no words; a null language is ``und``.
    """
    texts = docs.select(F.coalesce(language_column, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    counted = materialize(frequent_phrases(texts))
    known = counted.filter("phrase IS NOT NULL")
    candidates = known.filter("size > 1")
    covering = candidates.filter("size > 2").select("lang", "found", F.explode(_runs("2", "size - 1")).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("found").alias("covering"))
    open_ones = candidates.join(covering, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("covering") < COVERED_PERCENT * F.col("found"), F.lit(True)))
    cuts = open_ones.select("lang", "phrase", F.col("found").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"), F.split("phrase", " ").alias("words"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"),
                       F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("found").alias(name)), ["lang", side])
    exact = lambda column: f"CAST({column} AS DECIMAL(15, 0))"
    score = F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * ({exact('a')} * {exact('a')}) DIV ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = counted.filter("phrase IS NULL").select("lang", F.col("found").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
