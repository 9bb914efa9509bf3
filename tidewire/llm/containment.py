"""Benchmark items inside documents, by size-partitioned containment search."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.shingles import WIDTH, shingle_hashes, shingle_sets, word_hashes
from tidewire.llm.textblocks import blocks, utf8

PERCENT = 75
#: Fewer words than this are too common a phrase to tell an item by.
LEAST_WORDS = 3
#: Bytes of benchmark text that one pass over the documents carries.
PASS_BYTES = 8 << 20
_SIEVE_BITS = 22


class ItemIndex:
    """Minimum shingle hashes of benchmark items, searchable by hash.

    Items fall into size classes by powers of two.  An item of a class whose
    largest size is ``n`` is posted under its ``n * (1 - 0.75) + 1`` smallest
    hashes: a document that holds three quarters of its shingles holds at least
    one of those.  An item of three or four words is one shingle of that width,
    looked for among the documents' windows of as many words.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        values, starts = shingle_sets(data, offsets, unspaced=True)
        sizes = np.diff(word_hashes(data, offsets, unspaced=True)[1])
        self.short = {}
        for width in range(LEAST_WORDS, WIDTH):
            if len(items := np.flatnonzero(sizes == width)):
                items = items[np.argsort(values[starts[items]], kind="stable")]
                self.short[width] = values[starts[items]], items
        self.sets = [values[a:b] for a, b in zip(starts[:-1], starts[1:])]
        posted = []
        for k, own in enumerate(self.sets):
            largest = 1 << math.ceil(math.log2(max(len(own), 1)))
            sketch = own[:largest * (100 - PERCENT) // 100 + 1]
            posted.append(np.stack([sketch, np.full(len(sketch), k, np.uint64)], axis=1))
        flat = np.concatenate(posted) if posted else np.zeros((0, 2), np.uint64)
        flat = flat[np.argsort(flat[:, 0], kind="stable")]
        self.hashes, self.items = flat[:, 0].copy(), flat[:, 1].astype(np.int64)
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.hashes >> np.uint64(64 - _SIEVE_BITS)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(document, item, shingles found)`` for every contained item."""
        words = word_hashes(data, offsets, unspaced=True)
        whole = np.diff(words[1])
        for width, (hashes, items) in self.short.items():
            values, starts = shingle_hashes(*words, width)
            low, high = np.searchsorted(hashes, values), np.searchsorted(hashes, values, side="right")
            hits = np.flatnonzero(high > low)
            owners = np.searchsorted(starts, hits, side="right") - 1
            longer = whole[owners] >= WIDTH
            for document, first, last in sorted({*zip(owners[longer].tolist(), low[hits[longer]].tolist(), high[hits[longer]].tolist())}):
                yield from ((document, int(item), 1) for item in items[first:last])
        values, starts = shingle_hashes(*words)
        maybe = np.flatnonzero(self.sieve[values >> np.uint64(64 - _SIEVE_BITS)])
        low = np.searchsorted(self.hashes, values[maybe])
        high = np.searchsorted(self.hashes, values[maybe], side="right")
        found: dict[int, set[int]] = {}
        owners = np.searchsorted(starts, maybe, side="right") - 1
        for at in np.flatnonzero(high > low):
            found.setdefault(int(owners[at]), set()).update(self.items[low[at]:high[at]].tolist())
        for document, items in found.items():
            own = np.unique(values[starts[document]:starts[document + 1]])
            for item in sorted(items):
                shared = len(np.intersect1d(own, self.sets[item], assume_unique=True))
                if 100 * shared >= PERCENT * len(self.sets[item]):
                    yield document, item, shared


def contained_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find the documents that hold at least three quarters of the five-word
    shingles of an item.

    Returns one row per find: ``doc_id``, ``item_id``, ``n_shingles`` (the
    item's), ``n_found`` and ``containment``.  The items are read in blocks of
    about ``PASS_BYTES``, each searched in one pass over the documents, so the
    work on the documents needs no shuffle and no task holds more than a block.

    Null and blank texts hold nothing and are held by nothing.  An item of three
    or four words is found wherever these words stand together; one of fewer
    only where it is a document's whole text.  In scripts written without
    spaces, such as Chinese, each character counts as a word.  Equal items are
    all reported.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).filter("text IS NOT NULL")
    passes = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES))
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    found = None
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number) if passes > 1 else items
        table = part.toArrow().combine_chunks()
        names, texts = (table.column(c).combine_chunks() for c in ("item_id", "text"))
        shared = spark.sparkContext.broadcast((names, ItemIndex(texts)))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for block in blocks(batches):
                finds = np.array(list(index.search(*utf8(block.column("text")))), np.int64).reshape(-1, 3)
                sizes = np.array([len(index.sets[k]) for k in finds[:, 1]], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(finds[:, 0])), names.take(pa.array(finds[:, 1])), pa.array(sizes),
                     pa.array(finds[:, 2]), pa.array(finds[:, 2] / np.maximum(sizes, 1))],
                    ["doc_id", "item_id", "n_shingles", "n_found", "containment"])

        schema = f"doc_id {id_type}, item_id {item_type}, n_shingles long, n_found long, containment double"
        matches = docs.mapInArrow(search, schema)
        found = matches if found is None else found.union(matches)
    return found
