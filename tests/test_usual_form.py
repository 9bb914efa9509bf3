"""Frames in the feed's usual form are read from their text, with the results of a JSON parse."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import make_frames
from test_contracts import QUOTE, TRADE
from tidewire.functions.contracts import CONTRACTS
from tidewire.functions.usual_form import parts_sql
from tidewire.operators.classify import CLASSIFY_COLUMNS, classify

TRADE = {**TRADE, "s": "BTCUSDT"}
QUOTE = {**QUOTE, "s": "BTCUSDT"}


def frame(route, data, separators=(",", ":"), **change):
    return json.dumps({"stream": f"btcusdt@{route}", "data": {**data, **change}}, separators=separators)


CHANGES = [("aggTrade", TRADE, {}), ("aggTrade", TRADE, {"p": "0.00"}), ("aggTrade", TRADE, {"T": 1}), ("aggTrade", TRADE, {"e": ""}),
           ("aggTrade", TRADE, {"q": "7."}), ("aggTrade", TRADE, {"s": "btcusdt"}), ("aggTrade", TRADE, {"a": 10**18}),
           ("bookTicker", QUOTE, {}), ("bookTicker", QUOTE, {"b": "0"}), ("bookTicker", QUOTE, {"b": "1000000000"}),
           ("bookTicker", QUOTE, {"s": "A\\B"}), ("bookTicker", QUOTE, {"s": "é"})]


def test_same_result_as_a_parse(spark):
    rows = lambda separators: classify(make_frames(spark, [frame(r, d, separators, **c) for r, d, c in CHANGES])).select(
        "seq", *CLASSIFY_COLUMNS).orderBy("seq").collect()
    usual, spaced = rows((",", ":")), rows((", ", ": "))
    assert usual == spaced
    assert [r.status for r in usual].count("accepted") == 9


@pytest.mark.parametrize("text,usual", [
    (frame("aggTrade", TRADE), True), (frame("bookTicker", QUOTE), True), (frame("bookTicker", QUOTE) + "\n", False),
    (frame("bookTicker", QUOTE) + "}", False), (frame("bookTicker", TRADE), False), (frame("aggTrade", TRADE, a="7"), False)])
def test_usual_form_is_recognised(spark, text, usual):
    parts = spark.createDataFrame([(text,)], "value string").select(F.expr(parts_sql("value", CONTRACTS, {"aggTrade": ("M",)})).alias("parts")).first().parts
    assert (parts[0] == "") == usual
