"""Mixes of made-up documents: proportions, bounds and reruns."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewire.llm.mixing import mix_sources, source_schedule, target_words
from tidewire.llm.queries import mixed_documents


def test_targets_share_out_what_full_sources_leave():
    assert target_words([100, 100, 100], [1, 1, 1]) == [100, 100, 100]
    assert target_words([10, 1000], [5, 2]) == [30, 980]
    assert target_words([1, 10, 989], [5, 5, 1]) == [3, 30, 967]
    assert target_words([0, 50], [5, 1]) == [0, 50] and target_words([], []) == [] and target_words([0], [1]) == [0]


def test_every_stretch_of_the_schedule_has_the_right_proportions(spark):
    shares = [500.0, 300.0, 0.0, 199.99, 0.01]
    rows = sorted(source_schedule(spark, shares, 1000).collect())
    for k, share in enumerate(shares):
        assert [r.rank for r in rows if r.source == k] == list(range(sum(r.source == k for r in rows)))
        for start in range(0, 1000, 100):
            assert abs(sum(r.source == k for r in rows[start:start + 100]) - share / 10) <= 5
    assert Counter(r.source for r in rows)[4] == 1


def made_up_documents(spark):
    rnd = random.Random(4)
    rows = [(k, " ".join("w" * rnd.choice([1, 2]) for _ in range(rnd.choice([0, 1, 5, 40, 300]))) + rnd.choice(["", " \n", "\t"]),
             rnd.choice(["hot"] * 6 + ["b", "a", "é", "", None])) for k in range(600)]
    rows += [(601, None, "hot"), (602, "one", "tiny"), (603, "w " * 30_000, "hot"), (None, "two words", "a"), (5, "twice", "a"), (5, "twice", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "'x' AS number"), rows


def test_a_mix_meets_its_targets(spark):
    docs, rows = made_up_documents(spark)
    weights = {"hot": 1, "a": 5, "b": 2, None: 1, "é": 0, "tiny": 1}
    documents, mix = mix_sources(docs, weights, slot_words=64)
    got = documents.collect()
    assert len(got) == len(rows) and sum(r.size for r in got) == sum(len((t or "").split()) for _, t, _ in rows)
    taken, slots = defaultdict(int), Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and (r.taken > 0 or r.size == 0 or r.target < r.source_size)
    assert all(abs(taken[r.source] - r.target) <= 0.5 for r in got) and taken["é"] == taken[""] == 0 < taken["tiny"]
    pieces = mix.collect()
    per_document = Counter()
    for r in pieces:
        slots[r.slot] += r.n_words
        per_document[r.doc_id] += r.n_words
    assert per_document == Counter({k: n for k, n in ((r.doc_id, sum(x.taken for x in got if x.doc_id == r.doc_id)) for r in got) if n})
    assert max(n for slot, n in slots.items()) <= 3 * 64
    again, _ = mix_sources(docs.repartition(5), weights, slot_words=64)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))


def test_registered_columns_and_an_empty_table(spark, tmp_path):
    docs, rows = made_up_documents(spark)
    docs.select("doc_id", "text", "source").write.parquet(f"{tmp_path}/some/documents.parquet")
    mixed = mixed_documents(spark, f"{tmp_path}/some")
    assert mixed.columns == "doc_id size source_size target taken".split()
    assert mixed.count() == len(rows) and mixed.filter("taken > 3 * size").count() == 0
    docs.limit(0).select("doc_id", "text", "source").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert mixed_documents(spark, f"{tmp_path}/none").collect() == []
    docs.select("doc_id", F.lit(" ").alias("text"), "source").write.parquet(f"{tmp_path}/blank/documents.parquet")
    assert {r.taken for r in mixed_documents(spark, f"{tmp_path}/blank").collect()} == {0}
