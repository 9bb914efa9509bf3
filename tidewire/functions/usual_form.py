"""Reads frames in the feed's usual form from their text, without a JSON parse.

Nearly every frame is written alike: no white space, no escapes, a contract's wire
keys in their order, each in its usual JSON type.  One regular expression per contract
recognises such a text as a whole and cuts out its values.  Any other text, sound or
not, does not match and is left to the JSON parser.
"""

from __future__ import annotations

from tidewire.functions.coerce import fast_decimal, rule_sql
from tidewire.functions.sqltext import lit, named_struct

_CUT = "\x01"  # stands in no JSON text
_PLAIN = r" !#-\[\]-~"  # printable ASCII without quotes and backslashes
_NO_SMALL_LETTERS = r" !#-\[\]-`{-~"
_STREAM, _PAYLOAD, _FIRST_FIELD = 1, 2, 3  # positions among the parts


def _value(field) -> tuple[str, str]:
    """Pattern of a field's value with its text in a group, and the quote around it."""
    if field.kind == "string":
        return f"([{_NO_SMALL_LETTERS if field.rule == 'upper' else _PLAIN}]*)", '"'
    if field.kind == "decimal":
        return f"({fast_decimal(field.limit)})", '"'
    return {"long": "(0|[1-9][0-9]{0,17})", "boolean": "(true|false)"}[field.kind], ""


def _cut_sql(text: str, route: str, fields, flags) -> str:
    """SQL: stream, payload and field values of a frame of one route, each after a
    ``_CUT``; the text itself when it is not in the usual form."""
    values = {f.wire: _value(f) for f in fields} | {key: ("(true|false)", "") for key in flags}
    keys = ",".join(f'"{key}":{quote}{value}{quote}' for key, (value, quote) in values.items())
    pattern = rf'^\{{"stream":"([{_PLAIN}]*@{route})","data":\{{{keys}\}}\}}\z'
    group = {key: f"${k}" for k, key in enumerate(values, 2)}
    # The payload's keys in order, as ``to_json`` writes them.
    payload = ",".join(f'"{key}":{values[key][1]}{group[key]}{values[key][1]}' for key in sorted(values))
    parts = ["", "$1", f"{{{payload}}}", *[group[f.wire] for f in fields]]
    return f"regexp_replace({text}, {lit(pattern)}, {lit(_CUT.join(parts))})"


def parts_sql(text: str, contracts: dict[str, tuple], flags: dict[str, tuple[str, ...]]) -> str:
    """SQL: the parts of a frame in the usual form as an array, whose first element is
    empty; null or an array with another first element for any other text.  ``flags``
    names the boolean keys that follow a route's contract fields."""
    whens = " ".join(f"""WHEN contains({text}, '@{route}"') THEN {_cut_sql(text, route, fields, flags.get(route, ()))}"""
                     for route, fields in contracts.items())
    return f"split(CASE {whens} END, {lit(_CUT)})"


def usual_sql(parts: str, contracts: dict[str, tuple]) -> str:
    """SQL: ``struct<route, stream, payload, <route>: typed fields, ...>`` of a frame in the
    usual form; the typed fields are null for other routes and where one breaks its rule."""
    stream = f"get({parts}, {_STREAM})"
    typed = {}
    for route, fields in contracts.items():
        value = {f.column: f"CAST(get({parts}, {k}) AS {f.sql_type})" for k, f in enumerate(fields, _FIRST_FIELD)}
        rules = [rule_sql(f, value[f.column]) for f in fields if f.rule not in (None, "upper")]
        typed[route] = f"CASE WHEN {' AND '.join([f'endswith({stream}, {lit("@" + route)})', *rules])} THEN {named_struct(value)} END"
    fields = {"route": f"substring_index({stream}, '@', -1)", "stream": stream, "payload": f"get({parts}, {_PAYLOAD})", **typed}
    return f"CASE WHEN get({parts}, 0) = '' THEN {named_struct(fields)} END"
