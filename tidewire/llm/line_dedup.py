"""Lines that many documents repeat, kept in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import materialize

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
#: Tasks, at least, over which the documents of one line are dealt.
SLOTS = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def repeated_line_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which lines each document keeps, as a compressed bitmap.

    A line key of at least ``MIN_LENGTH`` characters in at least
    ``MIN_DOCUMENTS`` documents stays only in the largest id that has it.
    Returns ``(doc_id, keep)`` for documents that lose lines; ``keep`` lists
    ``(word, bits)``, where bit ``b`` of word ``w`` stands for line ``64 w + b``.
    Words without a lost line are left out.

    Hashes of the keys are range-partitioned and sorted by document, so the
    occurrence to keep comes first.  Each hash is dealt over slots: from the
    fourth document of a slot on, a line is lost whatever the other slots hold,
    and only the first three of each slot meet to settle the rest.  A line that
    a third of all documents share thus never meets in one task.
    """
    slots = max(SLOTS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lines = docs.filter(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.posexplode(F.split(text_column, "\n")).alias("position", "line")).select(
        "doc_id", "position", _key(F.col("line")).alias("key")).filter(F.char_length("key") >= MIN_LENGTH)
    hashed = materialize(lines.select(
        F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), "doc_id", "position",
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")))
    latest = F.col("doc_id").desc()
    in_slot = Window.partitionBy("hash_a", "hash_b", "slot").orderBy(latest)
    ranked = hashed.repartitionByRange("hash_a", "hash_b", "slot").withColumn("place", F.dense_rank().over(in_slot))
    ranked = materialize(ranked)
    key = Window.partitionBy("hash_a", "hash_b")
    settled = ranked.filter(F.col("place") <= MIN_DOCUMENTS).withColumn(
        "place", F.dense_rank().over(key.orderBy(latest))).withColumn("documents", F.max("place").over(key)).filter(
        (F.col("place") > 1) & (F.col("documents") >= MIN_DOCUMENTS))
    lost = ranked.filter(F.col("place") > MIN_DOCUMENTS).select("doc_id", "position").union(settled.select("doc_id", "position"))
    words = lost.groupBy("doc_id", F.floor(F.col("position") / 64).alias("word")).agg(
        F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    return words.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with their repeated lines removed, and two more columns:
    ``n_lines`` before and ``n_dropped``.

    The other lines stay as they are, joined by ``\\n``.  A null text stays null
    and counts as one line, as an empty one does; a row without an id keeps its
    text.
    """
    # The words up to the last one with a lost line, so that a line finds its own by position.
    dense = F.expr("""flatten(transform(keep, (entry, k) -> concat(
        array_repeat(-1L, CAST(entry.word - coalesce(get(keep, k - 1).word, -1L) - 1 AS INT)), array(entry.bits))))""")
    bitmaps = repeated_line_bitmaps(docs, id_column, text_column).select(
        F.col("doc_id").alias("__id"), F.col("keep").alias("__keep"), dense.alias("__words"))
    kept = F.expr(f"""array_join(filter(split(`{text_column}`, '\n'), (line, i) ->
        coalesce(shiftright(get(__words, CAST(i DIV 64 AS INT)), i % 64) & 1L, 1L) = 1L), '\n')""")
    lost = F.aggregate("__keep", F.lit(0), lambda n, word: n + 64 - F.bit_count(word["bits"]))
    text = F.coalesce(text_column, F.lit(""))
    return docs.join(bitmaps, docs[id_column] == F.col("__id"), "left").withColumns({
        "n_lines": (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(lost, F.lit(0)).cast("long"),
        text_column: F.when(F.col("__keep").isNull(), F.col(text_column)).otherwise(kept),
    }).drop("__id", "__keep", "__words")
