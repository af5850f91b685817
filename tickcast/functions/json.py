"""Strict JSON reading with exact JSON types.

``from_json`` is lenient: it turns a JSON number into text for a string field and
accepts the quoted string "NaN" for a double. The feeds need stricter rules (a
quoted number is not a number, a number is not a symbol), so text is parsed into
Spark's VARIANT type, which keeps the JSON type of every value, and each field is
checked against the type it must have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


def is_json_object(text: Column) -> Column:
    """True when the whole text is exactly one JSON object; never null.

    Three readings must agree, because each stops at another kind of fault: as the
    only element of an array and as the only field of an object, text after the
    closing brace breaks one or the other; the strict parser refuses single quotes.
    """
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    enclosed = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}")))) == F.lit(1)
    strict = F.from_json(text, "_none BOOLEAN, _fault STRING", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_fault"})
    opens_object = text.rlike(r"^\s*\{")
    return F.coalesce(opens_object & single & enclosed & strict["_fault"].isNull(), F.lit(False))


def object_fields(text: Column, names: list[str], more: str = "") -> Column:
    """The named top-level fields of a JSON object as a struct of VARIANT values,
    parsed once; null when the text is not exactly one JSON object.

    Each VARIANT keeps the JSON type of its value, so the typed accessors below can
    tell a quoted number from a number. A missing field is a SQL null, a JSON null
    a VARIANT of type VOID. ``more`` adds fields of other types to the schema.
    """
    schema = ", ".join([f"`{n}` VARIANT" for n in names] + [more] * bool(more))
    return F.when(is_json_object(text), F.from_json(text, schema))


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID for null..."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def is_number(value: Column) -> Column:
    """An unquoted JSON number (integer, decimal or exponent form)."""
    t = json_type(value)
    return F.coalesce(t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | F.startswith(t, F.lit("DECIMAL(")), F.lit(False))


def is_integer(value: Column) -> Column:
    """An unquoted JSON number without a fractional part."""
    t = json_type(value)
    return F.coalesce(t.isin(*_INTEGER_TYPES) | (F.startswith(t, F.lit("DECIMAL(")) & F.endswith(t, F.lit(",0)"))),
                      F.lit(False))


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def typed_value(value: Column, kind: str) -> Column:
    """A VARIANT value when its JSON type is ``kind``, else null.

    ``kind`` is ``string``, ``number`` (read as double) or ``integer`` (read as bigint).
    """
    if kind == "string":
        return F.when(is_string(value), as_string(value))
    if kind == "number":
        return F.when(is_number(value), as_double(value))
    if kind == "integer":
        return F.when(is_integer(value), as_long(value))
    raise ValueError(f"unknown JSON kind {kind!r}")
