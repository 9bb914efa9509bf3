"""The three captured trades and one quote, through to derived values and ids."""

from decimal import Decimal

from conftest import make_frames
from tidewire.operators.classify import classify
from tidewire.operators.envelopes import envelopes
from tidewire.operators.typed import accepted_quotes, accepted_trades, quote_values, trade_values

TRADES = [
    '{"stream":"btcusdt@aggTrade","data":{"e":"aggTrade","E":1786292575002,"s":"BTCUSDT","a":29960159,'
    '"p":"65231.11000000","q":"0.00153000","f":31588879,"l":31588879,"T":1786292575001,"m":false,"M":true}}',
    '{"stream":"btcusdt@aggTrade","data":{"e":"aggTrade","E":1786292634798,"s":"BTCUSDT","a":29960160,'
    '"p":"65225.03000000","q":"0.00048000","f":31588880,"l":31588880,"T":1786292634798,"m":false,"M":true}}',
    '{"stream":"btcusdt@aggTrade","data":{"e":"aggTrade","E":1786292822588,"s":"BTCUSDT","a":29960161,'
    '"p":"65191.61000000","q":"0.03834000","f":31588881,"l":31588881,"T":1786292822588,"m":false,"M":true}}',
]
# An invented quote; the captured sample holds trades only.
QUOTE = ('{"stream":"btcusdt@bookTicker","data":{"u":1001,"s":"btcusdt","b":"65231.10000000",'
         '"B":"0.50000000","a":"65231.13000000","A":"1.25000000"}}')


def test_trades_values_and_ids(spark):
    c = classify(make_frames(spark, TRADES + [QUOTE]))
    values = {r.dedup_key: r for r in trade_values(accepted_trades(c)).collect()}
    assert values["BTCUSDT:29960159"].notional == Decimal("99.8035983")
    assert values["BTCUSDT:29960160"].notional == Decimal("31.3080144")
    assert values["BTCUSDT:29960161"].notional == Decimal("2499.4463274")
    assert str(values["BTCUSDT:29960159"].trade_time) == "2026-08-09 16:22:55.001000"
    ids = {r.partition_key + r.event_type: r for r in envelopes(c).collect()}
    env = [r for r in envelopes(c).collect() if r.seq == 1][0]
    assert env.event_id == "2d67d5886232e0e8afc03c25406be08d39276c10dac0753d6c3b44f4c76a7a9a"
    assert env.ingest_hour == "2026-08-09T16"
    all_ids = {r.seq: r.event_id for r in envelopes(c).collect()}
    assert all_ids[2] == "2bdb0005a7735e6792cbb1a2bcdaeb96f5175b1b9b254268971991f7707b64d2"
    assert all_ids[3] == "762e2974af93590c6ca7783539f79e9b6a77d4dcb212ab600b348a1f1e0b2d27"
    assert all_ids[4] == "c4745f160deb36017094cac64a3234fb855ee3ace95840fa2177110f40b77ed5"
    assert ids


def test_quote_values(spark):
    c = classify(make_frames(spark, [QUOTE]))
    q = quote_values(accepted_quotes(c)).collect()[0]
    assert q.symbol == "BTCUSDT"
    assert q.spread == Decimal("0.03")
    assert q.mid_price == Decimal("65231.115")
    assert q.dedup_key == "BTCUSDT:1001"
    assert q.is_crossed is False


def test_event_id_example(spark):
    from pyspark.sql import functions as F

    from tidewire.functions.values import event_id
    row = spark.range(1).select(event_id(F.lit("aggTrade"), F.lit("ZEPUSDT:1538"), "1.0.0").alias("id")).first()
    assert row.id == "44b8407af2fc7f083939ff08384681a7b0c9525dcfaaaa526ec59c6585b03895"


def test_lag_of_a_trade_received_250ms_late(spark):
    from pyspark.sql import functions as F

    from tidewire.functions.values import lag_ms
    row = spark.range(1).select(
        lag_ms(F.timestamp_millis(F.lit(1786292575001)), F.timestamp_millis(F.lit(1786292575251))).alias("lag")
    ).first()
    assert row.lag == -250.0
