"""Range-bucketed running aggregates against a brute-force loop."""

import random

from pyspark.sql import functions as F

from tidewire.operators.ordered import running


def test_running_sum_and_max_match_a_loop(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    for _ in range(3000):
        seq += rnd.choice([1, 1, 2, 50, 100000])  # gaps of every size
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c"])
        value = rnd.choice([None, rnd.randint(-50, 50)])
        rows.append((seq, key, value))
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint")
    out = running(df, "seq", {"total": ("sum", F.coalesce("v", F.lit(0))), "top": ("max", F.col("v"))})
    got = {r.seq: (r.total, r.top) for r in out.collect()}
    total, top = 0, None
    for s, _, v in rows:
        total += v or 0
        top = v if top is None else (top if v is None else max(top, v))
        assert got[s] == (total, top)

    prior = running(df, "seq", {"before": ("max", F.col("v"))}, by=("key",), inclusive=False)
    got = {r.seq: r.before for r in prior.collect()}
    seen = {}
    for s, k, v in rows:
        assert got[s] == seen.get(k)
        if v is not None:
            seen[k] = v if seen.get(k) is None else max(seen[k], v)
