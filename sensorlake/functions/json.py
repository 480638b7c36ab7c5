"""Strict JSON handling of payload text, as Spark column expressions.

Payloads are parsed once into a VARIANT with ``try_parse_json``; the variant
parser rejects NaN and repeated keys, which is the strictness the fleet's
consumers need.  Values are then read from the variant with their JSON type
checked, so a quoted number never passes as a number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around a document.
_WS = "[ \\t\\r\\n]*"
# Follows the payload in an array, so that text after its first value cannot go unseen.
_END = "end of payload"
# The text of a JSON number.
NUMBER = "-?(?:0|[1-9][0-9]*)(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_path(key: str) -> str:
    """Variant path selecting one top-level key, safe for any key text."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def parse_object(payload: str | Column) -> Column:
    """Variant of ``payload`` when it is one strict JSON object, else null.

    Text that does not parse (including empty, truncated, NaN or repeated
    keys) and valid JSON that is not an object both give null, and so does an
    object followed by anything but white space.
    """
    p = _col(payload)
    return F.when(p.rlike("^" + _WS + "\\{"), parse_any(p))


def parse_any(payload: str | Column) -> Column:
    """Variant of any strict JSON document, else null.

    The variant parser stops after the first value, so the payload is parsed as
    the first element of an array whose second one must follow at once.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == _END
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Where a column is tested in a filter, Spark copies its expression into the filter for
    each mention; a parse would run that many times for each row.
    """
    return F.transform(F.array(value), use)[0]


def json_type(v: Column, key: str) -> Column:
    """Type name of ``v[key]`` ("STRING", "BIGINT", "DECIMAL(3,1)", "VOID"...), null if absent."""
    return F.schema_of_variant(F.variant_get(v, key_path(key), "variant"))


def json_number(v: Column, key: str) -> Column:
    """``v[key]`` as double when it is a JSON number, else null."""
    is_number = json_type(v, key).rlike(_NUMBER_TYPES)
    return F.when(is_number, F.variant_get(v, key_path(key), "double"))


def json_string(v: Column, key: str) -> Column:
    """``v[key]`` when it is a JSON string, else null."""
    return F.when(json_type(v, key) == F.lit("STRING"), F.variant_get(v, key_path(key), "string"))


def has_key(v: Column, key: str) -> Column:
    """True when the object ``v`` holds ``key`` (even with a JSON null value)."""
    return F.variant_get(v, key_path(key), "variant").isNotNull()


def object_keys(v: Column) -> Column:
    """Array of the top-level keys of an object variant."""
    return F.map_keys(v.try_cast("map<string,variant>"))


def normalized_text(payload: str | Column) -> Column:
    """The payload re-serialised as a JSON object, or '{}' when it is not one."""
    return F.coalesce(F.to_json(parse_object(payload)), F.lit("{}"))


def with_members(v: Column, changed: Column) -> Column:
    """JSON text of object ``v`` with the keys of ``changed`` (map of variants) set to its values.

    Every other key keeps its value.
    """
    kept = F.map_filter(v.try_cast("map<string,variant>"), lambda k, _: ~F.map_contains_key(changed, k))
    return F.to_json(F.to_variant_object(F.map_concat(kept, changed)))


def with_key(v: Column, key: str, value: Column) -> Column:
    """JSON text of object ``v`` with ``key`` set to the string ``value``.

    Every other key keeps its value; an existing ``key`` is replaced.
    """
    kept = F.map_filter(v.try_cast("map<string,variant>"), lambda k, _: k != key)
    added = F.map_filter(F.create_map(F.lit(key), value.cast("string").cast("variant")), lambda _, text: text.isNotNull())
    return F.to_json(F.to_variant_object(F.map_concat(kept, added)))


def quoted_number(v: Column, key: Column) -> Column:
    """Variant of the number that object ``v`` holds as text under ``key``.

    Null unless the value is a string and the whole of it is a JSON number.
    """
    value = v.try_cast("map<string,variant>")[key]
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return F.when(text.rlike(f"^{NUMBER}\\z"), F.try_parse_json(text))
