"""Strict JSON decoding of frame text and unwrapping of the frame envelope.

Spark's ``try_parse_json`` reads the first JSON value of its input and ignores
anything after it, so ``{"a":1} x`` would parse.  A frame must be exactly one
document, so the text is parsed inside a two-element array whose second element
is a hash of the text itself: ``[<text>,<xxhash64(text)>]``.  Trailing text
either breaks the array syntax or closes it early, and in both cases the second
element no longer equals the hash.  Forging it would need text that contains
its own hash.  One parse per frame, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two stream types the ingestion routes; anything else is 'unknown'.
ROUTES = ("aggTrade", "bookTicker")


def strict_json(text: Column) -> Column:
    """Variant of ``text`` if it is exactly one strict JSON document, else null.

    Surrounding JSON white space is allowed; truncation, single quotes, NaN
    literals, control characters and trailing text give null.  A repeated key
    keeps its last value (requires ``spark.sql.variant.allowDuplicateKeys``).
    """
    tag = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), tag.cast("string"), F.lit("]"))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "bigint") == tag,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def as_frame(doc: Column) -> Column:
    """``struct<stream: variant, data: variant>`` of an object document, else null.

    An absent key gives a SQL null field; a JSON null gives a variant null.
    """
    return F.try_variant_get(doc, "$", "struct<stream:variant,data:variant>")


def variant_kind(v: Column) -> Column:
    """Type name of a variant scalar: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID..."""
    return F.schema_of_variant(v)


def decode_status(doc: Column, frame: Column) -> Column:
    """'malformed_json', 'bad_frame' or 'ok' for a parsed document."""
    stream = frame.getField("stream")
    return (
        F.when(doc.isNull(), F.lit("malformed_json"))
        .when(frame.isNull(), F.lit("bad_frame"))
        .when(stream.isNotNull() & (variant_kind(stream) != F.lit("STRING")), F.lit("bad_frame"))
        .otherwise(F.lit("ok"))
    )


def stream_name(frame: Column) -> Column:
    """The frame's ``stream`` string, '' when the key is absent."""
    return F.coalesce(F.try_variant_get(frame.getField("stream"), "$", "string"), F.lit(""))


def frame_payload(doc: Column, frame: Column) -> Column:
    """``data`` when the key exists (even if JSON null), else the whole document."""
    return F.coalesce(frame.getField("data"), doc)


def stream_type(stream: Column) -> Column:
    """Text after the last '@' of the stream name; null when there is no '@'."""
    return F.when(stream.contains("@"), F.substring_index(stream, "@", -1))


def route(stype: Column) -> Column:
    """The stream type when it is exactly a routed type, else 'unknown'."""
    return F.when(stype.isin(*ROUTES), stype).otherwise(F.lit("unknown"))


# A JSON string whose escapes are hidden: a plain run of characters, which Java's
# regular expressions match in constant stack, however long the string is.
_STRING = '"[^"]*"'


def canonical_json(text: str) -> Column:
    """One spelling per JSON value, for comparing the JSON texts in column ``text``.

    ``text`` is written by ``to_json`` from a VARIANT, which already sorts keys and
    settles escapes and white space; what is left are numbers, such as ``10``, ``10.0``
    and ``1e1``.  Whole numbers become plain digits, others ``<digits>e<exponent>``.
    """
    # JSON text holds no control characters, so two of them can stand for escaped
    # backslashes and quotes while strings are looked for.
    plain = rf"""replace(replace({text}, '\\\\', char(1)), '\\"', char(2))"""
    # Tokens: strings, numbers, and all between them.  A number's digits are taken
    # without its point, and zeros at either end move into the exponent.
    number = """aggregate(array(x), CAST(NULL AS string), (_, n) -> aggregate(array(named_struct(
            'digits', replace(regexp_extract(n, '^-?([0-9.]+)', 1), '.', ''),
            'exponent', coalesce(CAST(nullif(regexp_extract(n, '[eE]([+-]?[0-9]+)$', 1), '') AS int), 0)
                        - length(regexp_extract(n, '[.]([0-9]+)', 1)))), CAST(NULL AS string), (_, v) ->
        CASE WHEN rtrim('0', v.digits) = '' THEN '0'
             ELSE concat(if(startswith(n, '-'), '-', ''), ltrim('0', rtrim('0', v.digits)),
                         CASE WHEN v.exponent + length(v.digits) - length(rtrim('0', v.digits)) BETWEEN 0 AND 400
                              THEN repeat('0', v.exponent + length(v.digits) - length(rtrim('0', v.digits)))
                              ELSE concat('e', v.exponent + length(v.digits) - length(rtrim('0', v.digits))) END) END))"""
    tokens = f"regexp_extract_all({plain}, '{_STRING}|-?[0-9][0-9.eE+-]*|[^\"0-9-]+', 0)"
    joined = f"array_join(transform({tokens}, x -> CASE WHEN x RLIKE '^-?[0-9]' THEN {number} ELSE x END), '')"
    spelled = rf"""replace(replace({joined}, char(2), '\\"'), char(1), '\\\\')"""
    # Texts without a point or exponent outside strings are spelled so already.
    return F.expr(f"CASE WHEN regexp_replace({plain}, '{_STRING}', '') RLIKE '[0-9][.eE]|-0' THEN {spelled} ELSE {text} END")
