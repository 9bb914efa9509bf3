"""One case per contract rule: decoding, routing, coercion and checks."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import make_frames
from tidewire.operators.classify import classify
from tidewire.operators.envelopes import envelope_violations, envelopes

TRADE = {"e": "aggTrade", "E": 1786292575002, "s": "BTCUSDT", "a": 29960159, "p": "65231.11000000",
         "q": "0.00153000", "f": 31588879, "l": 31588879, "T": 1786292575001, "m": False, "M": True}
QUOTE = {"u": 1001, "s": "btcusdt", "b": "65231.10000000", "B": "0.50000000", "a": "65231.13000000",
         "A": "1.25000000"}
LONG = {"e": "event_type", "E": "event_time_ms", "s": "symbol", "a": "agg_trade_id", "p": "price",
        "q": "quantity", "f": "first_trade_id", "l": "last_trade_id", "T": "trade_time_ms", "m": "is_buyer_maker"}


def trade(stream="btcusdt@aggTrade", **change):
    data = dict(TRADE)
    for k, v in change.items():
        if v is ...:
            data.pop(k)
        else:
            data[k] = v
    return json.dumps({"stream": stream, "data": data})


def quote(stream="btcusdt@bookTicker", **change):
    data = dict(QUOTE)
    data.update(change)
    return json.dumps({"stream": stream, "data": data})


CASES = [
    ("lower-case symbol", trade(s="btcusdt"), "accepted", []),
    ("long names and an extra key", json.dumps({"stream": "btcusdt@aggTrade", "data": {
        **{LONG[k]: v for k, v in TRADE.items() if k in LONG}, "M": True, "extra": 1}}), "accepted", []),
    ("m removed, M kept", trade(m=...), "invalid_payload", ["is_buyer_maker:missing"]),
    ("zero price, negative quantity", trade(p="0", q="-1"), "invalid_payload",
     ["price:not_positive", "quantity:not_positive"]),
    ("price abc", trade(p="abc"), "invalid_payload", ["price:bad_type"]),
    ("price NaN string", trade(p="NaN"), "invalid_payload", ["price:bad_type"]),
    ("price true", trade(p=True), "invalid_payload", ["price:bad_type"]),
    ("price null", trade(p=None), "invalid_payload", ["price:bad_type"]),
    ("price 9 places", trade(p="0.000000001"), "invalid_payload", ["price:out_of_range"]),
    ("price 1e9", trade(p="1000000000"), "invalid_payload", ["price:out_of_range"]),
    ("price 1e9 in exponent form", trade(p="1e9"), "invalid_payload", ["price:out_of_range"]),
    ("price with trailing zeros past 8 places", trade(p="1.5000000000"), "accepted", []),
    ("unquoted price", trade(p=65231.11), "accepted", []),
    ("id as string", trade(a="7"), "accepted", []),
    ("id as whole float", trade(a=7.0), "accepted", []),
    ("id with a fraction", trade(a=1.5), "invalid_payload", ["agg_trade_id:bad_type"]),
    ("id beyond 64 bits", trade(a=99999999999999999999), "invalid_payload", ["agg_trade_id:out_of_range"]),
    ("symbol a number", trade(s=1), "invalid_payload", ["symbol:bad_type"]),
    ("maker on", trade(m="on"), "accepted", []),
    ("maker 2", trade(m=2), "invalid_payload", ["is_buyer_maker:bad_type"]),
    ("maker 1", trade(m=1), "accepted", []),
    ("T at the lower bound", trade(T=1500000000000), "accepted", []),
    ("T at the upper bound", trade(T=4000000000000), "accepted", []),
    ("T below the bound", trade(T=1499999999999), "invalid_payload", ["trade_time_ms:implausible_time"]),
    ("T above the bound", trade(T=4000000000001), "invalid_payload", ["trade_time_ms:implausible_time"]),
    ("E in seconds", trade(E=1786292575), "invalid_payload", ["event_time_ms:implausible_time"]),
    ("other e, f above l", trade(e="other", f=10, l=5), "accepted", []),
    ("quote zero size", quote(B="0"), "accepted", []),
    ("quote negative size", quote(B="-1"), "invalid_payload", ["bid_qty:negative"]),
    ("crossed quote", quote(a="65231.00000000"), "accepted", []),
    ("stream with two @", trade(stream="a@b@aggTrade"), "accepted", []),
    ("stream with empty symbol", trade(stream="@aggTrade"), "accepted", []),
    ("stream without @", trade(stream="aggTrade"), "unknown_stream", []),
    ("wrong-case type", trade(stream="btcusdt@aggtrade"), "unknown_stream", []),
    ("type with a space", trade(stream="btcusdt@aggTrade "), "unknown_stream", []),
    ("other type", trade(stream="btcusdt@depth@100ms"), "unknown_stream", []),
    ("payload beside stream", json.dumps({"stream": "btcusdt@aggTrade", **TRADE}), "accepted", []),
    ("bare payload", json.dumps(TRADE), "unknown_stream", []),
    ("data null", '{"stream":"btcusdt@aggTrade","data":null}', "invalid_payload", ["payload:bad_type"]),
    ("data an array", '{"stream":"btcusdt@aggTrade","data":[1]}', "invalid_payload", ["payload:bad_type"]),
    ("truncated", trade()[:40], "malformed_json", []),
    ("empty", "", "malformed_json", []),
    ("blank", "   ", "malformed_json", []),
    ("trailing text", trade() + " x", "malformed_json", []),
    ("trailing bracket", trade() + "]", "malformed_json", []),
    ("two documents", trade() + trade(), "malformed_json", []),
    ("single quotes", "{'stream':'btcusdt@aggTrade'}", "malformed_json", []),
    ("NaN literal", '{"stream":"btcusdt@aggTrade","data":{"p":NaN}}', "malformed_json", []),
    ("surrounding white space", "  " + trade() + "\n", "accepted", []),
    ("array frame", "[1]", "bad_frame", []),
    ("null frame", "null", "bad_frame", []),
    ("string frame", '"abc"', "bad_frame", []),
    ("stream null", '{"stream":null,"data":{}}', "bad_frame", []),
    ("stream a number", '{"stream":5,"data":{}}', "bad_frame", []),
    ("subscription reply", '{"result":null,"id":34}', "unknown_stream", []),
    ("repeated key keeps the last", trade().replace('{"stream":"btcusdt@aggTrade"', '{"stream":"x@other","stream":"btcusdt@aggTrade"'),
     "accepted", []),
    ("wire key wins over long name", json.dumps({"stream": "btcusdt@aggTrade", "data": {**TRADE, "price": "abc"}}),
     "accepted", []),
    ("null wire key wins over long name", json.dumps({"stream": "btcusdt@aggTrade", "data": {**TRADE, "p": None, "price": "1.5"}}),
     "invalid_payload", ["price:bad_type"]),
]


@pytest.fixture(scope="module")
def classified(spark):
    frames = make_frames(spark, [c[1] for c in CASES] + [None])
    return {r.seq: r for r in classify(frames).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_case(classified, i):
    name, _, status, errors = CASES[i]
    row = classified[i + 1]
    assert (row.status, list(row.errors)) == (status, errors), name


def test_null_frame_is_malformed(classified):
    assert classified[len(CASES) + 1].status == "malformed_json"


def test_typed_values(classified):
    by_name = {c[0]: classified[i + 1] for i, c in enumerate(CASES)}
    assert by_name["lower-case symbol"].trade.symbol == "BTCUSDT"
    assert by_name["id as string"].trade.agg_trade_id == 7
    assert by_name["id as whole float"].trade.agg_trade_id == 7
    assert by_name["maker on"].trade.is_buyer_maker is True
    assert str(by_name["wire key wins over long name"].trade.price) == "65231.11000000"
    assert str(by_name["price with trailing zeros past 8 places"].trade.price) == "1.50000000"
    assert by_name["crossed quote"].quote.symbol == "BTCUSDT"


def test_partition_key_length(spark):
    frames = make_frames(spark, [trade(s="X" * 256), trade(s="Y" * 257)])
    bad = envelope_violations(envelopes(classify(frames))).collect()
    assert [(r.seq, r.key_length, r.reason) for r in bad] == [(2, 257, "partition_key:too_long")]


def test_one_parse_per_frame(spark):
    frames = make_frames(spark, [trade()])
    plan = classify(frames).filter(F.col("status") == "accepted")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
