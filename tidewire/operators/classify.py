"""Decode, unwrap, route and validate every frame in one narrow stage.

``classify`` adds to each input row:

  decode       'ok', 'malformed_json' or 'bad_frame'
  stream       the frame's stream name ('' when absent; null when undecodable)
  stream_type  text after the last '@' (null without '@')
  route        'aggTrade', 'bookTicker' or 'unknown' (null when undecodable)
  payload      the unwrapped payload as JSON text with sorted keys (a VARIANT from ``decode_frames``)
  status       'accepted', 'malformed_json', 'bad_frame', 'unknown_stream', 'invalid_payload'
  errors       ordered ``column:code`` entries, empty unless invalid_payload
  trade        typed trade struct for accepted aggTrade frames, else null
  quote        typed quote struct for accepted bookTicker frames, else null

Nothing shuffles here: it is one projection over the input, so it runs where
the data is read and scales with the number of input partitions.  Frames in the
feed's usual form are read from their text; all others are parsed as JSON and
checked field by field.  Both readings sit below a generator so that filters on their
results, which Catalyst pushes down, cannot copy them into every predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewire.functions.contracts import CONTRACTS, QUOTE, TRADE, TRADE_EXTRA_KEYS
from tidewire.functions.coerce import check_fields
from tidewire.functions.jsonio import ROUTES
from tidewire.functions.sqltext import SqlChain, ident, in_list
from tidewire.functions.usual_form import parts_sql, usual_sql

CLASSIFY_COLUMNS = [
    "decode", "stream", "stream_type", "route", "payload",
    "status", "errors", "trade", "quote",
]

STATUSES = ("accepted", "malformed_json", "bad_frame", "unknown_stream", "invalid_payload")


def _strict_parse_sql(text: str) -> str:
    """SQL: struct of the text parsed inside ``[<text>,<hash>]`` and the hash
    (see ``tidewire.functions.jsonio.strict_json``)."""
    t = ident(text)
    return (f"named_struct('w', try_parse_json(concat('[', {t}, ',', CAST(xxhash64({t}) AS string), ']')), "
            f"'h', xxhash64({t}))")


def _decode(chain: SqlChain, text: str) -> SqlChain:
    base = list(chain.columns)
    # The parse sits below a generator: filters on its results are not pushed
    # beneath it, so the JSON is parsed exactly once per frame.
    chain.generate(f"explode(array({_strict_parse_sql(text)})) AS _p", ["_p"])
    chain.select([("_doc", "CASE WHEN try_variant_get(_p.w, '$[1]', 'bigint') = _p.h "
                           "THEN try_variant_get(_p.w, '$[0]', 'variant') END")], keep=base)
    chain.select([("_frame", "try_variant_get(_doc, '$', 'struct<stream:variant,data:variant>')")])
    chain.select([("decode", "CASE WHEN _doc IS NULL THEN 'malformed_json' WHEN _frame IS NULL THEN 'bad_frame' "
                             "WHEN _frame.stream IS NOT NULL AND schema_of_variant(_frame.stream) <> 'STRING' "
                             "THEN 'bad_frame' ELSE 'ok' END")])
    chain.select([
        ("stream", "CASE WHEN decode = 'ok' THEN coalesce(try_variant_get(_frame.stream, '$', 'string'), '') END"),
        ("payload", "CASE WHEN decode = 'ok' THEN coalesce(_frame.data, _doc) END"),
    ], keep=base + ["decode"])
    chain.select([("stream_type", "CASE WHEN contains(stream, '@') THEN substring_index(stream, '@', -1) END")])
    chain.select([("route", f"CASE WHEN decode = 'ok' THEN CASE WHEN stream_type IN {in_list(ROUTES)} "
                            f"THEN stream_type ELSE 'unknown' END END")])
    return chain.select([], keep=base + ["decode", "stream", "stream_type", "route", "payload"]).fence()


def decode_frames(frames: DataFrame, text: str = "value") -> DataFrame:
    """Add decode, stream, stream_type, route and payload to every row."""
    return _decode(SqlChain(frames), text).build()


def classify(frames: DataFrame, text: str = "value") -> DataFrame:
    """Classify every row of ``frames`` (any columns, frame text in ``text``)."""
    base = list(frames.columns)
    chain = SqlChain(frames)
    chain.generate(f"explode(array({parts_sql(ident(text), CONTRACTS, {'aggTrade': tuple(TRADE_EXTRA_KEYS)})})) AS _parts", ["_parts"])
    chain.generate(f"explode(array({usual_sql('_parts', CONTRACTS)})) AS _usual", ["_usual"], keep=base)
    # A sound frame in the usual form is done; to the steps below it is a null text.
    sound = "coalesce(_usual.aggTrade IS NOT NULL OR _usual.bookTicker IS NOT NULL, false)"
    chain.select([("_sound", sound)])
    chain.select([("_text", f"CASE WHEN NOT _sound THEN {ident(text)} END")])
    _decode(chain, "_text")
    chain.select([("_obj", f"CASE WHEN route IN {in_list(ROUTES)} THEN "
                           f"try_variant_get(payload, '$', 'struct<_:variant>') IS NOT NULL END")])
    check_fields(chain, "payload", TRADE, "_t_", "route = 'aggTrade' AND _obj", extra_keys=TRADE_EXTRA_KEYS)
    check_fields(chain, "payload", QUOTE, "_q_", "route = 'bookTicker' AND _obj")
    decoded = ["decode", "stream", "stream_type", "route", "payload"]
    chain.select([("_errors", "CASE WHEN NOT _obj THEN array('payload:bad_type') ELSE coalesce(_t_errors, _q_errors) END")],
                 keep=base + ["_sound", "_usual", *decoded, "_t_value", "_q_value"])
    chain.select([("status", "CASE WHEN _sound THEN 'accepted' WHEN decode <> 'ok' THEN decode "
                             "WHEN route = 'unknown' THEN 'unknown_stream' "
                             "WHEN size(_errors) > 0 THEN 'invalid_payload' ELSE 'accepted' END")])
    usual = {"decode": "'ok'", "stream": "_usual.stream", "stream_type": "_usual.route", "route": "_usual.route",
             "payload": "_usual.payload"}
    checked = {name: name for name in decoded} | {"payload": "to_json(payload)"}
    chain.select([
        *[(name, f"CASE WHEN _sound THEN {usual[name]} ELSE {checked[name]} END") for name in decoded],
        ("status", "status"),
        ("errors", "CASE WHEN status = 'invalid_payload' THEN _errors ELSE CAST(array() AS array<string>) END"),
        ("trade", "CASE WHEN _sound THEN _usual.aggTrade WHEN status = 'accepted' AND route = 'aggTrade' THEN _t_value END"),
        ("quote", "CASE WHEN _sound THEN _usual.bookTicker WHEN status = 'accepted' AND route = 'bookTicker' THEN _q_value END"),
    ], keep=base)
    # Generator barrier: later filters on status/route stay above this point
    # instead of re-evaluating the contract checks inside each predicate.
    cols = list(chain.columns)
    chain.generate(f"inline(array(struct({', '.join(ident(c) for c in cols)})))", cols, keep=[])
    return chain.build()
