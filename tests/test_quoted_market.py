"""The quoted market against plain loops over made-up trades and quotes."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tidewire.operators.quoted_market import hourly_spread, trades_beside_quotes
from tidewire.plans import frames as fr

START = datetime(2026, 8, 9, 22, 50)


def made_up_quotes(n=900):
    rnd = random.Random(11)
    rows = []
    for update_id in range(n):
        at = START + timedelta(microseconds=1000 * rnd.choice([rnd.randint(0, 9_000_000), rnd.randint(0, 40)]))
        bid = Decimal(rnd.randint(100, 130)) / 10
        rows.append(("HOT" if rnd.random() < 0.6 else rnd.choice("AB"), at, update_id, bid, bid + Decimal(rnd.randint(-2, 9)) / 10))
    return rows


QUOTE = "struct<update_id:bigint,bid_price:decimal(17,8),ask_price:decimal(17,8)>"


def test_trades_meet_the_quote_that_stood(spark):
    rnd = random.Random(12)
    quotes = made_up_quotes()
    trades = [(rnd.choice(["HOT", "HOT", "A", "NONE"]), k, int((rnd.choice(quotes)[1] - datetime(1970, 1, 1)).total_seconds() * 1000)
               + rnd.choice([0, 0, -1, 5]), Decimal(rnd.randint(100, 140)) / 10) for k in range(500)]
    schema = f"symbol string, received_at timestamp, trade struct<agg_trade_id:bigint,trade_time_ms:bigint,price:decimal(17,8),quantity:decimal(20,8)>, quote {QUOTE}"
    events = spark.createDataFrame([(s, at, None, (u, b, a)) for s, at, u, b, a in quotes]
                                   + [(s, START, (k, ms, price, Decimal(1)), None) for s, k, ms, price in trades], schema)
    got = {r.agg_trade_id: r for r in trades_beside_quotes(events).collect()}
    assert len(got) == len(trades)
    for symbol, k, ms, price in trades:
        at = datetime(1970, 1, 1) + timedelta(milliseconds=ms)
        stood = max(((t, u, b, a) for s, t, u, b, a in quotes if s == symbol and t <= at and a >= b), default=(None,) * 4)
        placement = None if stood[0] is None else "above_ask" if price > stood[3] else "below_bid" if price < stood[2] else "inside"
        assert (got[k].quoted_at, got[k].update_id, got[k].bid_price, got[k].ask_price, got[k].placement) == (*stood, placement)
    assert trades_beside_quotes(events.limit(0)).count() == 0


def test_hourly_spread_matches_a_loop(spark):
    quotes = made_up_quotes()
    table = spark.createDataFrame(quotes, "symbol string, received_at timestamp, update_id bigint, bid_price decimal(17,8), ask_price decimal(17,8)")
    got = {(r.symbol, r.quote_hour): r for r in hourly_spread(table).collect()}
    stood, spread, received = defaultdict(int), defaultdict(float), defaultdict(int)
    for symbol in ("HOT", "A", "B"):
        own = sorted(q for q in quotes if q[0] == symbol and q[4] >= q[3])
        for (_, at, _, bid, ask), later in zip(own, [*own[1:], None]):
            hour = at.replace(minute=0, second=0, microsecond=0)
            received[symbol, hour] += 1
            while later and at < later[1]:
                hour = at.replace(minute=0, second=0, microsecond=0)
                end = min(later[1], hour + timedelta(hours=1))
                us = (end - at) // timedelta(microseconds=1)
                stood[symbol, hour] += us
                spread[symbol, hour] += us * float(ask - bid)
                at = end
        assert sum(us for (s, _), us in stood.items() if s == symbol) == (own[-1][1] - own[0][1]) // timedelta(microseconds=1)
    assert {k: (r.stood_us, r.quotes) for k, r in got.items()} == {k: (us, received[k]) for k, us in stood.items()}
    assert all(abs(r.avg_spread - spread[k] / stood[k]) < 1e-9 and 10 <= r.avg_mid <= 14 for k, r in got.items())
    assert hourly_spread(table.limit(0)).count() == 0


def test_jobs_over_the_frame_table(spark, small_dir):
    matched = fr.trade_quote_match(spark, small_dir)
    assert matched.columns == "symbol agg_trade_id trade_time price quantity update_id quoted_at bid_price ask_price placement".split()
    trades = fr.notional_by_symbol(spark, small_dir).agg(F.sum("trades")).first()[0]
    assert matched.count() == trades == matched.select("symbol", "agg_trade_id").distinct().count()
    hours = fr.hourly_quoted_spread(spark, small_dir)
    assert hours.columns == "symbol quote_hour quotes stood_us avg_spread avg_mid".split()
    assert hours.filter("stood_us > 3600000000 OR avg_spread < 0").count() == 0 < hours.count()


def test_hourly_spread_makes_its_quotes_once(spark, tmp_path):
    spark.sql("SELECT 'A' AS symbol, timestamp_seconds(id * 60) AS received_at, id AS update_id, CAST(1 AS decimal(17,8)) AS bid_price, "
              "CAST(2 AS decimal(17,8)) AS ask_price FROM range(100)").write.parquet(f"{tmp_path}/quotes")
    hours = hourly_spread(spark.read.parquet(f"{tmp_path}/quotes"))
    assert hours.agg({"quotes": "sum"}).first()[0] == 100
    assert not [f for f in hours.inputFiles() if str(tmp_path) in f]
