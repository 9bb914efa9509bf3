"""Near-duplicate documents by an inverted join on MinHash coordinates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.components import components
from tidewire.llm.shingles import mix, shingle_sets, signatures
from tidewire.llm.textblocks import blocks, list_column, utf8
from tidewire.session import materialize

PERCENT = 75
COORDINATES = 40
#: A pair of similarity 0.75 shares 30 of 40 coordinates on average, and fewer
#: than 16 about once in a million.
MATCHES = 16
#: Comparisons of every document with one head each, before groups are paired.
ROUNDS = 2


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        values, starts = shingle_sets(*utf8(block.column("text")))
        sizes = np.diff(starts)
        filled = np.flatnonzero(sizes)
        marks = np.zeros((3, len(sizes)), np.uint64)
        coordinates = np.zeros((0, COORDINATES), np.uint64)
        if len(filled):
            own = np.append(starts[:-1][filled], starts[-1])
            coordinates = signatures(values, own, COORDINATES)
            marks[0, filled] = np.add.reduceat(values, own[:-1])
            marks[1, filled] = np.add.reduceat(mix(values), own[:-1])
        ends = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum((sizes > 0) * COORDINATES, out=ends[1:])
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(sizes), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
             list_column(coordinates.reshape(-1).view(np.int64), ends)],
            ["id", "n_shingles", "mark_a", "mark_b", "signature"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        values, starts = shingle_sets(*utf8(block.column("text")))
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), list_column(values.view(np.int64), starts)], ["id", "shingles"])


def _postings(signed: DataFrame) -> DataFrame:
    """``(token, id, n_shingles, weight)``: each document under its rarest
    coordinate values.  ``weight`` counts the holders of all its values; in a
    group of copies, the text that the others derive from has the largest.

    Two documents that agree in ``MATCHES`` coordinates agree in one of any
    ``COORDINATES - MATCHES + 1`` of them, so the most frequent values are
    skipped, and so are those that one document alone has.
    """
    tokens = signed.select("id", "n_shingles", F.explode("signature").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = tokens.join(shared, "token").groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"))
    prefix = F.slice("shared", 1, F.size("shared") - F.lit(MATCHES - 1))
    weight = F.aggregate("shared", F.lit(0).cast("long"), lambda total, t: total + t["holders"])
    return ranked.filter(F.size("shared") >= MATCHES).select("id", "n_shingles", weight.alias("weight"), F.explode(prefix).alias("t")).select(
        F.col("t.token").alias("token"), "id", "n_shingles", "weight")


def _placed(postings: DataFrame, grouped: DataFrame | None) -> DataFrame:
    """The postings with each document's group so far."""
    if grouped is None:
        return postings.withColumn("component", F.col("id"))
    return postings.join(grouped.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _nearest_heads(placed: DataFrame, turn: int) -> DataFrame:
    """``(a, b)``: each document with the head of another group that it meets in
    most lists.  A list's head is its heaviest document; later turns choose it
    from another quarter of the documents each."""
    able = placed if turn == 0 else placed.filter(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(4)) == 0)
    heads = able.groupBy("token").agg(F.max(F.struct("weight", "id", "component")).alias("head"))
    met = placed.join(heads, "token").filter(F.col("head.component") != F.col("component")).groupBy(
        "id", F.col("head.id").alias("head")).agg(F.count("*").alias("met"))
    return met.groupBy("id").agg(F.max(F.struct("met", "head")).alias("best")).select(
        F.col("best.head").alias("a"), F.col("id").alias("b"))


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(left, "a").join(right, "b").filter(
        both * (100 + PERCENT) >= PERCENT * (F.size("a_set") + F.size("b_set"))).select("a", "b")


def _across_heads(placed: DataFrame, signed: DataFrame) -> DataFrame:
    """Candidate pairs of documents in ``placed`` that have different heads.

    Most documents of a long list have one head.  Only the others are paired with
    the whole list, so its length isn't squared.
    """
    main = placed.groupBy("token", "head").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).groupBy("token").agg(
        F.max_by("head", F.struct("n", "head")).alias("main"), F.count("*").alias("heads"),
        F.min("low").alias("low"), F.max("high").alias("high")).filter("heads > 1 AND low < high").select("token", "main")
    mixed = placed.join(main, "token").withColumn("aside", F.col("head") != F.col("main"))
    lists = mixed.groupBy("id").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    mixed = materialize(mixed.join(lists, "id").join(signed.select("id", "signature"), "id"))
    left, right = (mixed.select("token", F.col("id").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in (
        "head", "component", "aside", "n_shingles", "tokens", "signature")]) for x in "ab")
    # Two documents meet in several lists; the first of these gives the pair.
    return left.filter("a_aside").join(right, "token").filter(
        (F.col("a_component") != F.col("b_component")) & (F.col("a_head") != F.col("b_head"))
        & (~F.col("b_aside") | (F.col("a") < F.col("b")))
        & (100 * F.least("a_n_shingles", "b_n_shingles") >= PERCENT * F.greatest("a_n_shingles", "b_n_shingles"))
        & (F.array_min(F.array_intersect("a_tokens", "b_tokens")) == F.col("token"))
        & (F.size(F.array_intersect("a_signature", "b_signature")) >= MATCHES)).select("a", "b")


def _below_one_head(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate pairs of ``members(id, head, component, apart)`` that have one
    head, where at least one of the two is ``apart``: not in the head's group.

    Documents are described by the shingles in which they differ from the head.
    Sets of ``a`` and ``b`` shingles with ``x`` and ``y`` differences, ``o`` of them
    in common, differ from each other in ``x + y - 2 * o`` shingles; linked ones in
    a share ``q`` of ``a + b`` at most.  A document apart differs from the head by
    more than that, so a link needs ``least`` differences in common, and then the
    two share one of their rarest.  What all texts have from the head is never
    looked up.
    """
    own = members.join(members.filter("apart").select("head").distinct(), "head").join(sets, "id").join(
        sets.select(F.col("id").alias("head"), F.col("shingles").alias("head_set")), "head")
    told = materialize(own.select(
        "head", "id", "component", "apart", F.size("shingles").alias("size"), F.size("head_set").alias("head_size"),
        F.concat(F.array_except("shingles", "head_set"), F.array_except("head_set", "shingles")).alias("differences")))
    single = told.select("head", "id", "apart", F.explode("differences").alias("shingle"))
    shared = single.groupBy("head", "shingle").agg(F.count("*").alias("holders"), F.max("apart").alias("any_apart")).filter(
        "holders > 1 AND any_apart").drop("any_apart")
    ranked = single.join(shared, ["head", "shingle"]).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    q = f"{100 - PERCENT} / {100 + PERCENT}"
    ranked = told.join(ranked, "id").withColumn("n", F.size("differences")).select(
        "head", "id", "component", "apart", "size", "n", "shared",
        # Of a document apart and any other: 2 * o >= x + y - q * (a + b), where y >= o and b <= head_size + y.
        F.expr(f"IF(apart, size(shared) + 1 - ceil(round((n - {q} * (size + head_size)) / (1 + {q}), 6)), 0)").alias("ahead"),
        # Of any document and one apart, whose x is above q * (a + head_size).
        F.expr(f"size(shared) - floor(round((n + {q} * (head_size - size)) / 2, 6))").alias("behind"))
    posted = materialize(ranked.select("head", "id", "component", "apart", "size", "n", F.size("shared").alias("n_shared"), "ahead", "behind", F.posexplode(
        F.expr("slice(shared, 1, greatest(ahead, behind, 0))")).alias("place", "t")).withColumn("shingle", F.col("t.shingle")).drop("t"))
    left, right = (posted.filter(f"place < {reach}").select("head", "shingle", F.col("id").alias(x), *[
        F.col(c).alias(f"{x}_{c}") for c in ("component", "apart", "size", "n", "n_shared", "place")]) for x, reach in (("a", "ahead"), ("b", "behind")))
    return left.join(right, ["head", "shingle"]).filter(
        (F.col("a_component") != F.col("b_component")) & (~F.col("b_apart") | (F.col("a") < F.col("b")))
        # Where two documents meet first, all they have in common is still to come; later meetings need not give the pair again.
        & F.expr(f"2 * least(a_n_shared - a_place, b_n_shared - b_place) + 0.001 >= a_n + b_n - {q} * (a_size + b_size)")).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked by a shingle similarity of 0.75 or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set of
    five-word shingles), ``component_id`` (the smallest id in its group, itself
    included) and ``kept`` (whether it is that one).

    * Documents with equal sets are one class; only its smallest id is compared.
    * Classes are posted under their rarest MinHash coordinate values.  Each is
      compared with the head of a posting list that it meets most often, for a
      few rounds, which joins nearly all of a group without pairing its members.
    * Of what is still apart, documents with different first heads are paired
      where they meet in a list, and those with one head where they share rare
      differences from it.
    * Candidate pairs are confirmed on their full sets.

    A null, empty or blank text has no shingle and is linked with nothing.  A
    null id is its own group, with a null ``component_id``.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    described = materialize(docs.mapInArrow(
        _describe, "id long, n_shingles long, mark_a long, mark_b long, signature array<long>"))
    same_set = ["n_shingles", "mark_a", "mark_b"]
    classes = materialize(described.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set).agg(
        F.min("id").alias("first_id"), F.min_by("signature", "id").alias("signature")))
    signed = classes.select(F.col("first_id").alias("id"), "n_shingles", "signature")
    postings = materialize(_postings(signed))

    sets = materialize(docs.join(postings.select("id").distinct(), "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))
    nearest = materialize(_nearest_heads(_placed(postings, None), 0))
    # A head is heavier than what it heads, so this leads upwards; most of a group then has one head.
    above = nearest.select(F.col("b").alias("a"), F.col("a").alias("above"))
    heads = materialize(nearest.join(above, "a", "left").select(F.coalesce("above", "a").alias("a"), "b"))
    links = materialize(_alike(nearest.union(heads).distinct(), sets))
    grouped = components(links)
    for turn in range(1, ROUNDS):
        found = materialize(_alike(_nearest_heads(_placed(postings, grouped), turn), sets))
        if found.isEmpty():
            break
        links = links.union(found)
        grouped = components(links)

    placed = _placed(postings, grouped).join(heads.select(F.col("b").alias("id"), F.col("a").alias("head")), "id", "left").withColumn(
        "head", F.coalesce("head", "id"))
    group_of = grouped.select(F.col("node").alias("head"), F.col("component").alias("head_component"))
    members = placed.filter("head != id").select("id", "head", "component").distinct().join(group_of, "head", "left").select(
        "id", "head", "component", (F.col("component") != F.coalesce("head_component", "head")).alias("apart"))
    pairs = _across_heads(placed, signed).union(_below_one_head(members, sets))
    grouped = components(links.union(_alike(pairs, sets)))

    members = classes.join(grouped.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "id")
    return described.join(members, same_set, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
