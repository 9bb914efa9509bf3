"""Mixing documents of several sources in given proportions."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.ordered import place_among, running
from tidewire.session import materialize

#: Words of a slot of the mix.
SLOT_WORDS = 2_048
#: How often a document may be taken at most.
REPEATS = 3
#: Slots are placed in order of their number's reversed bits.
_BITS = 40


def target_words(sizes: list[int], weights: list[float], repeats: int = REPEATS) -> list[float]:
    """The words to take from each source: all words shared out by weight, where no
    source gives more than ``repeats`` times its size and the others share the rest."""
    targets, open_ones, rest = [0.0] * len(sizes), [k for k, size in enumerate(sizes) if size and weights[k] > 0], sum(sizes)
    while open_ones:
        whole = sum(weights[k] for k in open_ones)
        for k in open_ones:
            targets[k] = rest * weights[k] / whole
        full = [k for k in open_ones if targets[k] > repeats * sizes[k]]
        if not full:
            break
        for k in full:
            targets[k] = float(repeats * sizes[k])
            rest -= repeats * sizes[k]
        open_ones = [k for k in open_ones if k not in full]
    return targets


def source_schedule(spark, shares: list[float], slots: int) -> DataFrame:
    """``(slot, source, rank)``: which source fills each slot of the mix, and the
    how-manieth of its source the slot is, counted from 0.

    Slot ``k`` falls on the van der Corput point of ``k``, its binary digits read
    backwards behind the point, which lies in one source's part of the unit
    interval.  Any stretch of the mix thus holds the sources in nearly the right
    proportions.  A source too small to be met gets one slot of its own.
    """
    total, bounds, reached = sum(shares), [], 0.0
    for share in shares[:-1]:
        reached += share
        bounds.append(int(reached / total * (1 << _BITS)) - 1)
    point = F.conv(F.reverse(F.lpad(F.bin("id"), _BITS, "0")), 2, 10).cast("long")
    placed = materialize(spark.range(slots).select(F.col("id").alias("slot"), place_among(bounds, point).alias("source")))
    met = {row.source for row in placed.select("source").distinct().collect()}
    missed = [(crc32(str(k).encode()) % slots, k) for k, share in enumerate(shares) if share > 0 and k not in met]
    if missed:
        placed = placed.union(spark.createDataFrame(missed, "slot long, source int"))
    ranked = running(placed, "slot", {"rank": ("sum", F.lit(1))}, by=("source",))
    return ranked.withColumn("rank", F.col("rank") - 1)


def mix_sources(docs: DataFrame, weights: dict[str | None, float], id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", repeats: int = REPEATS, slot_words: int = SLOT_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that each source gives its share of all words.

    ``weights`` names the sources to mix; others, and those of weight 0, give
    nothing.  A source that would have to repeat its documents more than
    ``repeats`` times gives that much, and the others share the rest by weight.

    Returns two tables:

    * per document ``doc_id``, ``size`` (words), ``source``, ``source_size``,
      ``target`` (words to take from the source) and ``taken`` (from the document);
    * the mix: ``slot``, ``doc_id``, ``first_word`` and ``n_words``, the stretches of
      documents that fill each slot.

    A source's documents are shuffled by a hash of their ids and laid end to end,
    as often as the target asks for.  That stream is cut into blocks of equal
    numbers of words, which fill the source's slots in order.  Only one row per
    source reaches the driver.  A null source is a source too; a null text has no
    words and is never taken.  The same documents give the same mix.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), words.alias("size")))
    totals = {row.source: row.size for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    targets = target_words(sizes, [weights.get(name, 0.0) for name in names], repeats)
    slots = max(1, -(-sum(sizes) // slot_words))
    if not any(targets):
        targets_met, schedule = [0] * len(names), spark.createDataFrame([], "slot long, source int, rank long")
    else:
        schedule = materialize(source_schedule(spark, targets, slots))
        targets_met = [0] * len(names)
        for row in schedule.groupBy("source").count().collect():
            targets_met[row.source] = row["count"]
    # Equal blocks: as many words as a source's slots need to hold its target.
    blocks = [(k, name, sizes[k], targets[k], round(targets[k]), -(-round(targets[k]) // targets_met[k]) if targets_met[k] else 1)
              for k, name in enumerate(names)]
    sources = spark.createDataFrame(blocks, "number int, name string, source_size long, target double, wanted long, block long")

    known = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(F.col("name"))).drop("name").withColumn("shuffled", F.xxhash64("doc_id", F.lit(7)))
    placed = materialize(running(known, ["shuffled", "doc_id"], {"end": ("sum", F.col("size"))}, by=("number",)))
    placed = placed.withColumn("start", F.col("end") - F.col("size"))
    # Each time around, a document covers a stretch of its source's stream, and that stretch some blocks.
    rounds = placed.filter("size > 0 AND wanted > start").select(
        "number", "start", "doc_id", "size", "wanted", "block", F.explode(F.expr("sequence(start, wanted - 1, source_size)")).alias("begin"))
    cut = rounds.withColumn("stop", F.least(F.col("begin") + F.col("size"), F.col("wanted"))).withColumn(
        "rank", F.explode(F.expr("sequence(begin DIV block, (stop - 1) DIV block)")))
    low, high = F.greatest("begin", F.col("rank") * F.col("block")), F.least("stop", (F.col("rank") + 1) * F.col("block"))
    mix = cut.join(schedule.withColumnRenamed("source", "number"), ["number", "rank"]).select(
        "slot", "number", "start", "doc_id", (low - F.col("begin")).alias("first_word"), (high - low).alias("n_words"))
    taken = mix.groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
    # Empty documents share their place with the next one.
    own = placed.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
    documents = own.join(taken, ["number", "start"], "left").select(
        "doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return documents, mix.select("slot", "doc_id", "first_word", "n_words")
