"""JSON texts that mean the same value have one canonical spelling."""

import json

from pyspark.sql import functions as F

from tidewire.functions.jsonio import canonical_json

EQUAL = [
    ["10", "1e1", "10.0", "1.0E+1", "100e-1"], ["0", "-0", "0.0", "0e5"], ["-2.5", "-25e-1", "-2.50"], ["1e300", "10e299"], ["123", "123.000"],
    ["0.001", "1e-3"], ["true"], ["null"], ['"10"'], ['"1e1"'], ['"10.0"'], ['"a\\"1.0"', '"a\\u00221.0"'], ['"a\\\\"', '"a\\u005c"'],
    ['{"a":1,"b":[1.50,{"c":2}]}', '{ "b": [15e-1, {"c": 2.0}], "a": 1.0 }'], ['{"a":1,"b":[1.5,{"c":"2.0"}]}'], ['[]'], ['{}'], ['[1,23]'], ['[12,3]'],
]


def test_equal_values_have_one_spelling(spark):
    rows = [(k, t) for k, same in enumerate(EQUAL) for t in same]
    table = spark.createDataFrame(rows, "k int, t string").withColumn("payload", F.to_json(F.parse_json("t")))
    spelled = {}
    for r in table.select("k", "t", canonical_json("payload").alias("c")).collect():
        assert json.loads(r.c, parse_int=float) == json.loads(r.t, parse_int=float)
        spelled.setdefault(r.k, set()).add(r.c)
    assert all(len(s) == 1 for s in spelled.values())
    assert len(set.union(*spelled.values())) == len(EQUAL)


def test_long_strings_are_spelled_in_bounded_stack(spark):
    """A payload's string may be as long as a whole document, with an escape at every step."""
    long = "a\\\"\n" * 20_000  # made up for this test
    table = spark.createDataFrame([(json.dumps({"n": n, "x": long}).replace("10", t),) for n, t in ((10, "10"), (10, "1e1"))], "t string")
    spelled = table.select(F.to_json(F.parse_json("t")).alias("payload")).select(canonical_json("payload")).collect()
    assert spelled[0] == spelled[1]
    assert json.loads(spelled[0][0]) == {"n": 10, "x": long}
