"""Lax coercion of payload fields, with an error code per field.

A field is read under its wire key, else under its long name; the wire key wins
when both exist.  The first code that applies is reported:

  missing           absent under both keys
  bad_type          JSON null, or a form the field's kind does not accept
  out_of_range      more than 8 decimal places, too wide for the column, beyond 64 bits
  not_positive      trade price or quantity <= 0
  negative          quote price or size < 0
  implausible_time  E or T outside the accepted millisecond range

Accepted forms: strings take JSON strings only; integers take integers, integer
strings, whole-valued numbers and booleans; decimals take finite numbers and
numeric strings, exactly; booleans take true/false, 0/1 and the words in
``TRUE_WORDS``/``FALSE_WORDS`` in any case.  Numbers are never rounded: a value
is accepted only if its decimal text is exact at the column's scale.

Sound payloads in the feed's usual form are recognised as a whole and read in one
step.  Only the others go through the checks field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.sqltext import ROW, RareSteps, SqlChain, ascii_lower_sql, ident, in_list, lit, named_struct, upper_sql
from tidewire.functions.contracts import (
    FALSE_WORDS,
    MAX_TIME_MS,
    MIN_TIME_MS,
    TRUE_WORDS,
    Field,
)

# Decimal text: sign, digits with an optional point, optional exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"


def key_groups(fields) -> list[list[str]]:
    """JSON keys of the fields (wire keys and long names), split into groups in
    which no two keys differ only by case, so each group can be read with one
    struct cast and its fields referenced by name."""
    return key_groups_of([f.wire for f in fields] + [f.column for f in fields])


def key_groups_of(keys: list[str]) -> list[list[str]]:
    """``keys`` split into groups with no two keys differing only by case."""
    groups: list[list[str]] = []
    for key in keys:
        for g in groups:
            if key.lower() not in {k.lower() for k in g}:
                g.append(key)
                break
        else:
            groups.append([key])
    return groups


def read_keys(payload: Column, keys: list[str]) -> Column:
    """One pass over the payload object: ``struct<key: variant, ...>``."""
    return F.try_variant_get(payload, "$", "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.try_variant_get(v, "$", "struct<_:variant>").isNotNull()


_DIGIT_START = in_list(["-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9"])


def fast_decimal(limit: int) -> str:
    """Pattern of plain unsigned decimal text with at most 8 places and fewer integer
    digits than ``limit`` has zeros: surely exact and in range."""
    digits = len(str(limit)) - 1
    return f"[0-9]{{1,{digits}}}(?:[.][0-9]{{0,8}})?"


def _places_sql(int_part: str, frac: str, exp_text: str) -> str:
    """SQL: decimal places needed to write a number exactly, from its text parts.

    ``1.50`` needs 1, ``1.5e-8`` needs 9, ``1200e-2`` needs 0.  Null when the
    exponent does not fit an int.
    """
    exp = f"CAST(CASE WHEN {exp_text} = '' THEN 0 ELSE try_cast({exp_text} AS int) END AS bigint)"
    digits = f"concat({int_part}, {frac})"
    trailing = f"(length({digits}) - length(trim(TRAILING '0' FROM {digits})))"
    return (f"CASE WHEN trim(BOTH '0' FROM {digits}) = '' THEN CAST(0 AS bigint) "
            f"ELSE greatest(CAST(length({frac}) AS bigint) - {exp} - {trailing}, CAST(0 AS bigint)) END")


def _general_checks(payload: str, fields, needed: str) -> str:
    """SQL: ``array<struct<value, error>>``, an element per field of a payload of any form:
    the value's text (null on error) and, if it failed, its ``column:code`` entry.
    Null where ``needed`` does not hold; such rows cost nothing.

    The fields form an array, and one expression checks its elements, whatever their
    kind, so planning and compiling it does not grow with the contract.  The JSON kind
    of a value is read from the first character of its JSON text: a quote for strings,
    t/f for booleans, n for null, a digit or minus for numbers.
    """
    # 1. one struct cast per group of keys, then each field's rules beside its raw variant
    groups = key_groups(fields)
    where = {k: f"{ROW}.keys{i}.{ident(k)}" for i, g in enumerate(groups) for k in g}
    keys = {f"keys{i}": f"try_variant_get({payload}, '$', {lit('struct<' + ','.join(ident(k) + ':variant' for k in g) + '>')})"
            for i, g in enumerate(groups)}
    values = [named_struct({"name": lit(f.column), "kind": lit(f.kind), "rule": lit(f.rule or ""),
                            "top": f"{f.limit or 0}L", "v": f"coalesce({where[f.wire]}, {where[f.column]})"}) for f in fields]
    each = RareSteps(f"transform(CASE WHEN {needed} THEN array({named_struct(keys)}) END, {ROW} -> array({', '.join(values)}))[0]",
                     ["name", "kind", "rule", "top", "v"])
    kind, rule, v, j, k, t, num, val = (f"{ROW}.{name}" for name in ("kind", "rule", "v", "j", "k", "t", "num", "val"))

    # 2. JSON text, then its first character (null when absent) and text when a string or a number
    #    (a number beyond the double range is read as infinite; its text is made a number again)
    each.step({"j": f"CASE WHEN schema_of_variant({v}) = 'DOUBLE' AND to_json({v}) LIKE '\"%' "
                    f"THEN if(to_json({v}) LIKE '\"-%', '-1e400', '1e400') ELSE to_json({v}) END"})
    each.step({"k": f"substr({j}, 1, 1)",
               "t": f"CASE WHEN {j} LIKE '\"%' THEN try_variant_get({v}, '$', 'string') "
                    f"WHEN substr({j}, 1, 1) IN {_DIGIT_START} THEN {j} END"}, drop=("v", "j"))

    # 3. numbers are split into digits, fraction and exponent to count their decimal places exactly
    each.step({"num": f"coalesce({t} RLIKE {lit(NUMBER)} AND ({kind} <> 'long' OR {k} IN {_DIGIT_START}), false)",
               "parts": f"split(translate({t}, 'E+', 'e'), 'e')"})
    mantissa = f"translate(get({ROW}.parts, 0), '-', '')"
    each.step({"int": f"split_part({mantissa}, '.', 1)", "frac": f"split_part({mantissa}, '.', 2)",
               "exp": f"coalesce(get({ROW}.parts, 1), '')"}, drop=("parts",))
    each.step({"pl": f"CASE WHEN {num} THEN {_places_sql(f'{ROW}.int', f'{ROW}.frac', f'{ROW}.exp')} END"}, drop=("int", "frac", "exp"))
    each.step({"whole": f"CASE WHEN {num} AND {ROW}.pl = 0 THEN try_cast({t} AS decimal(38,0)) END",
               "wide": f"CASE WHEN {num} AND {ROW}.pl <= 8 THEN try_cast({t} AS decimal(38,8)) END",
               "plain": f"coalesce({t} RLIKE {lit(INTEGER)}, false)"})

    # 4. accepted form, and the value's text, null when it is out of range
    word, truth = ascii_lower_sql(t), f"{k} IN ('t', 'f')"
    each.step({
        "form": f"coalesce(CASE {kind} WHEN 'string' THEN {k} = '\"' "
                f"WHEN 'long' THEN {truth} OR {ROW}.plain OR ({num} AND {ROW}.pl = 0) "
                f"WHEN 'decimal' THEN {num} "
                f"ELSE {truth} OR ({k} = '\"' AND {word} IN {in_list(TRUE_WORDS + FALSE_WORDS)}) "
                f"OR ({k} IN {_DIGIT_START} AND {ROW}.whole IN (0, 1)) END, false)",
        "val": f"CASE {kind} WHEN 'string' THEN {t} "
               f"WHEN 'long' THEN CASE WHEN {truth} THEN if({k} = 't', '1', '0') "
               f"WHEN {ROW}.plain THEN CAST(try_cast({t} AS bigint) AS string) "
               f"ELSE CAST(try_cast(try_cast({t} AS decimal(38,0)) AS bigint) AS string) END "
               f"WHEN 'decimal' THEN CASE WHEN abs({ROW}.wide) < {ROW}.top THEN CAST({ROW}.wide AS string) END "
               f"ELSE CAST(CASE WHEN {truth} THEN {k} = 't' WHEN {k} = '\"' THEN {word} IN {in_list(TRUE_WORDS)} "
               f"ELSE {ROW}.whole = 1 END AS string) END",
    }, drop=("num", "pl", "whole", "plain", "t"))

    # 5. the first failing check, and the value
    broken = " ".join(f"WHEN {rule} = '{name}' AND NOT {_RULES[name].format(number)} THEN '{code}'" for name, code in _RULE_CODES.items()
                      for number in [f"try_cast({val} AS bigint)" if name == "time" else f"{ROW}.wide"])
    each.step({"value": f"CASE WHEN {rule} = 'upper' THEN {upper_sql(val)} ELSE {val} END",
               "error": f"concat({ROW}.name, ':', CASE WHEN {k} IS NULL THEN 'missing' WHEN NOT {ROW}.form THEN 'bad_type' "
                        f"WHEN {val} IS NULL THEN 'out_of_range' {broken} END)"}, drop=tuple(each.names))
    return each.sql


_RULE_CODES = {"positive": "not_positive", "non_negative": "negative", "time": "implausible_time"}
_RULES = {"positive": "{} > 0", "non_negative": "{} >= 0", "time": f"{{}} BETWEEN {MIN_TIME_MS} AND {MAX_TIME_MS}"}


def rule_sql(f: Field, value: str) -> str:
    """SQL: whether a typed value keeps its field's rule."""
    return f"coalesce({_RULES[f.rule].format(value)}, false)"


_SCHEMA_KIND = {"string": "STRING", "long": "BIGINT", "decimal": "STRING", "boolean": "BOOLEAN"}
_SQL_KIND = {"string": "string", "long": "bigint", "decimal": "string", "boolean": "boolean"}


def canonical_schemas(fields, extra: dict[str, str]) -> list[str]:
    """``schema_of_variant`` text of a payload that holds exactly the wire keys
    in their usual JSON types (strings for decimals), with and without the
    ``extra`` keys the feed adds."""
    base = {f.wire: _SCHEMA_KIND[f.kind] for f in fields}
    out = []
    for keys in (base, {**base, **extra}):
        out.append("OBJECT<" + ", ".join(f"{k}: {keys[k]}" for k in sorted(keys)) + ">")
    return out


def check_fields(chain: SqlChain, payload: str, fields, prefix: str, active: str,
                 extra_keys: dict[str, str] | None = None) -> SqlChain:
    """Add ``<prefix>value`` (the typed fields as a struct, each null on error) and
    ``<prefix>errors`` (ordered ``column:code`` entries, null or empty when sound), both
    null where ``active`` does not hold.

    Most payloads arrive in one canonical form: exactly the wire keys, each in
    its usual JSON type, decimals as plain strings that surely fit.  One
    ``schema_of_variant`` recognises that form; such payloads are read with
    one typed struct cast per key group and only the value rules are checked.
    Every other payload goes through the general checks, which accept every
    lenient form and report every error code.
    """
    schemas = canonical_schemas(fields, extra_keys or {})
    wire_groups = key_groups_of([f.wire for f in fields])
    by_wire = {f.wire: f for f in fields}
    where = {k: f"{prefix}keys.g{i}.{ident(k)}" for i, g in enumerate(wire_groups) for k in g}
    typed = {f"g{i}": f"try_variant_get({payload}, '$', "
                      f"{lit('struct<' + ','.join(ident(k) + ':' + _SQL_KIND[by_wire[k].kind] for k in g) + '>')})"
             for i, g in enumerate(wire_groups)}
    chain.select([(f"{prefix}keys", f"CASE WHEN {active} AND schema_of_variant({payload}) IN {in_list(schemas)} "
                                    f"THEN {named_struct(typed)} END")])
    value = {f.column: f"CAST({where[f.wire]} AS {f.sql_type})" for f in fields}
    sound = [f"{where[f.wire]} RLIKE {lit(f'^{fast_decimal(f.limit)}$')}" for f in fields if f.kind == "decimal"]
    sound += [rule_sql(f, value[f.column]) for f in fields if f.rule is not None and f.rule != "upper"]
    value.update({f.column: upper_sql(where[f.wire]) for f in fields if f.rule == "upper"})
    chain.select([(f"{prefix}plain", f"CASE WHEN {' AND '.join([f'{prefix}keys IS NOT NULL', *sound])} "
                                     f"THEN {named_struct(value)} END")], drop=(f"{prefix}keys",))
    chain.select([(f"{prefix}checked", _general_checks(payload, fields, f"({active}) AND {prefix}plain IS NULL"))])
    general = {f.column: f"CAST(get({prefix}checked, {k}).value AS {f.sql_type})" for k, f in enumerate(fields)}
    return chain.select([(f"{prefix}value", f"coalesce({prefix}plain, CASE WHEN {prefix}checked IS NOT NULL THEN {named_struct(general)} END)"),
                         (f"{prefix}errors", f"array_compact({prefix}checked.error)")], drop=(f"{prefix}plain", f"{prefix}checked"))
