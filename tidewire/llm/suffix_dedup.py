"""Removal of long byte strings that occur more than once, by a distributed
merge sort of suffixes."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.shingles import mix, powers
from tidewire.llm.suffix_merge import Run, common_prefix, merge
from tidewire.llm.textblocks import blocks, utf8

#: Bytes that a repeated string has at least.
LENGTH = 200
#: Every repeated string holds one of the chosen places among its first
#: ``REACH`` bytes, with ``GRAM`` bytes of it behind.
REACH = 176
GRAM = LENGTH - REACH + 1
#: Text whose suffixes one task merges.
PART_BYTES = 16 << 20
_GROUP_BYTES = 1 << 20
_ZSTD = pa.Codec("zstd", compression_level=5)
_BASE = 0x9E6C63D0676A9A99
_INVERSE = pow(_BASE, -1, 1 << 64)


class Fingerprints:
    """Hashes of any substrings of a byte block."""

    def __init__(self, data: np.ndarray):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(_BASE, len(data)), out=self.total[1:])
        self.down = powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes."""
        return mix((self.total[size:] - self.total[:-size]) * self.down[:-size])


def _stretches(data: np.ndarray, offsets: np.ndarray, prints: Fingerprints) -> tuple[np.ndarray, ...]:
    """``(low, high, place, gram)``: stretches of string starts that choose the
    same place, the one with the smallest hash of ``GRAM`` bytes in reach."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = prints.every(GRAM)
    best = np.arange(len(grams), dtype=np.int32)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        near, far = best[:-step], best[step:]
        best = np.where(grams[far] < grams[near], far, near)
        width += step
    fits = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(fits)[:len(best)] > 0)
    places = best[starts].astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return starts[first], starts[last], places[first], grams[places[first]]


def _packed(strings: list[bytes]) -> bytes:
    return _ZSTD.compress(b"".join(strings), asbytes=True)


def _unpacked(packed: bytes, sizes: bytes) -> bytes:
    return _ZSTD.decompress(packed, sum(sizes), asbytes=True)


def _runs(parts: int):
    """Sorted, front-coded runs of the suffixes at the chosen places.  Rows
    without a run tell what repeats within a block."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("shared", pa.binary()), ("sizes", pa.binary()), ("tails", pa.binary()),
                            ("left_sizes", pa.binary()), ("lefts", pa.binary()), ("keys", pa.list_(pa.int64())),
                            ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            keys = block.column("key").to_numpy(zero_copy_only=False)
            prints = Fingerprints(data)
            low, high, place, gram = _stretches(data, offsets, prints)
            if not len(low):
                continue
            owner = np.searchsorted(offsets, low, side="right") - 1
            # Equal stretches of a block are repeats already; one of them stands for all.
            whole = prints.of(low, high + LENGTH) + mix(((high - low) * LENGTH + place - low).astype(np.uint64))
            _, chosen, same, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            twice = count[same] > 1
            rows = [{"part": int(keys[0] % parts), "keys": keys[owner[twice]], "starts": (low - offsets[owner])[twice],
                     "ends": (high + LENGTH - offsets[owner])[twice]}] if twice.any() else []
            text = data.tobytes()
            suffixes = [text[a:b] for a, b in zip(place[chosen].tolist(), (high[chosen] + LENGTH).tolist())]
            part = (gram[chosen] % np.uint64(parts)).astype(np.int64).tolist()
            order = sorted(range(len(chosen)), key=lambda i: (part[i], suffixes[i]))
            at = 0
            while at < len(order):
                to = at
                shared, tails, before = bytearray(), [], b""
                while to < len(order) and part[order[to]] == part[order[at]]:
                    suffix = suffixes[order[to]]
                    known = common_prefix(before, suffix)
                    shared.append(known)
                    tails.append(suffix[known:])
                    before = suffix
                    to += 1
                own = chosen[order[at:to]]
                lefts = [text[a:b] for a, b in zip(low[own].tolist(), place[own].tolist())]
                rows.append({"part": part[order[at]], "shared": bytes(shared), "sizes": bytes(map(len, tails)),
                             "tails": _packed(tails), "left_sizes": bytes(map(len, lefts)), "lefts": _packed(lefts),
                             "keys": keys[owner[own]], "starts": low[own] - offsets[owner[own]], "ends": None})
                at = to
            yield pa.RecordBatch.from_pylist(rows, schema)

    return code


def _repeats(stretches: list[tuple[bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(key, start, end)`` of what repeated strings cover, for stretches
    ``(text, number of string starts, key, start)``."""
    sizes = np.array([len(s[0]) for s in stretches])
    counts = np.array([s[1] for s in stretches])
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(stretches)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = first[owner] + within
    prints = Fingerprints(np.frombuffer(b"".join(s[0] for s in stretches), np.uint8)).of(starts, starts + LENGTH)
    order = np.argsort(prints)
    equal = prints[order[1:]] == prints[order[:-1]]
    again = np.zeros(len(prints), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    hits = np.flatnonzero(again)
    owners, low = np.unique(owner[hits], return_index=True)
    high = np.append(low[1:], len(hits))[:len(low)] - 1
    for k, a, b in zip(owners.tolist(), within[hits[low]].tolist(), within[hits[high]].tolist()):
        yield stretches[k][2], stretches[k][3] + a, stretches[k][3] + b + LENGTH


def _merge_part(table: pa.Table) -> pa.Table:
    """Merge the runs of one part and find the strings that occur twice."""
    known = table.filter(pc.is_null(table["shared"]))
    columns = table.filter(pc.is_valid(table["shared"])).to_pydict()
    runs = [Run(shared, sizes, _unpacked(tails, sizes))
            for shared, sizes, tails in zip(columns["shared"], columns["sizes"], columns["tails"])]
    lefts = [_unpacked(packed, sizes) for packed, sizes in zip(columns["lefts"], columns["left_sizes"])]
    left_ends = [np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64).tolist() for sizes in columns["left_sizes"]]
    seen = [0] * len(runs)
    found: list[tuple[int, int, int]] = []
    ready: list[tuple[bytes, int, int, int]] = []
    group: list[tuple[int, int, int, bytes]] = []
    held = 0

    def close() -> None:
        """Keep the strings of a group that some neighbour shares far enough."""
        nonlocal held
        for i, (shared, run, at, suffix) in enumerate(group if len(group) > 1 else ()):
            reach = max(shared if i else 0, group[i + 1][0] if i + 1 < len(group) else 0)
            begin = left_ends[run][at - 1] if at else 0
            text = lefts[run][begin:left_ends[run][at]] + suffix[:reach]
            if len(text) >= LENGTH:
                ready.append((text, len(text) - LENGTH + 1, columns["keys"][run][at], columns["starts"][run][at]))
                held += len(text)
        group.clear()

    for shared, run, suffix in merge(runs):
        if shared < GRAM:
            close()
            if held > _GROUP_BYTES:
                found.extend(_repeats(ready))
                ready.clear()
                held = 0
        group.append((shared, run, seen[run], suffix))
        seen[run] += 1
    close()
    if ready:
        found.extend(_repeats(ready))
    keys, starts, ends = zip(*found) if found else ((), (), ())
    across = pa.table({"key": pa.array(keys, pa.int64()), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})
    within = pa.table([pc.list_flatten(known[name]) for name in ("keys", "starts", "ends")], across.column_names)
    return pa.concat_tables([across, within]).combine_chunks()


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        rows = []
        for k, covered in enumerate(block.column("covered").to_pylist()):
            text = data[offsets[k]:offsets[k + 1]]
            change = np.zeros(len(text) + 1, np.int32)
            for span in covered or ():
                change[span["start"]] += 1
                change[span["end"]] -= 1
            lost = np.cumsum(change)[:-1] > 0
            rows.append((text[~lost].tobytes(), len(text), int(lost.sum()), int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())))
        kept, size, removed, spans = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(kept, pa.binary()), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64())], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte that a string of ``LENGTH`` bytes covers which also
    starts anywhere else, in the same document or another.

    Returns one row per document: ``doc_id``, ``kept`` (the remaining bytes),
    ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (unbroken removed runs).
    All copies go, and strings are judged on the texts as they come in.

    * Equal strings choose the same place among their first bytes, so only the
      suffixes at chosen places are sorted, about one in 88.  Each carries the
      few bytes before it.
    * A task sorts the suffixes of its block into a run, front-codes it, and
      deals it over parts by the suffixes' first bytes.
    * A part merges its runs with a loser tree.  Suffixes that share less than
      ``GRAM`` bytes with both neighbours are unique; within the others, equal
      strings are found by fingerprint.

    A null or empty text has no bytes.  Rows equal in id and text are copies of
    each other; a null id is kept as it is.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PART_BYTES))
    runs = texts.filter(F.octet_length("text") >= LENGTH).select("key", "text").mapInArrow(
        _runs(parts), "part int, shared binary, sizes binary, tails binary, left_sizes binary, lefts binary, "
                      "keys array<long>, starts array<int>, ends array<int>")
    spans = runs.groupBy("part").applyInArrow(_merge_part, "key long, start int, end int")
    covered = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("covered"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return texts.join(covered, "key", "left").select("id", "text", "covered").mapInArrow(
        _cut, f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")
