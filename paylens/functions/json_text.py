"""Strict JSON parsing.

Spark's JSON parser stops after the first value and ignores trailing content. The text is therefore parsed
as the first item of an array whose second item is a sentinel, which appears in that position only if the
text was exactly one complete value. The sentinel is the text's own hash, so the input cannot forge it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    lit,
    rint,
    schema_of_variant,
    sha2,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from paylens.functions.binding import chain_expressions
from paylens.functions.numbers import parse_number

_SENTINEL_FIELD = "_end_of_text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_OUTPUT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _item_before_sentinel(
    items: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    return chain_expressions(
        items,
        lambda pair: when((size(pair) == 2) & is_sentinel(get(pair, 1)), get(pair, 0)),
    )


def _sentinel_value(text: Column) -> Column:
    return sha2(text, 256)


def parse_object(
    text: Column, fields: Sequence[str], string_fields: Sequence[str] = ()
) -> Column:
    """Parse ``fields`` of a JSON object into a struct of variants; null unless ``text`` is exactly one object.

    Fields in ``string_fields`` are read as strings, which is faster but cannot distinguish ``1.0`` from ``"1.0"``.
    """
    struct_fields = [
        StructField(name, StringType() if name in string_fields else VariantType())
        for name in fields
    ]
    schema = ArrayType(
        StructType([*struct_fields, StructField(_SENTINEL_FIELD, StringType())])
    )
    wrapped = concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        _sentinel_value(text),
        lit('"}]'),
    )
    return _item_before_sentinel(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
        lambda item: item[_SENTINEL_FIELD] == _sentinel_value(text),
    )


def parse_object_array(text: Column) -> Column:
    """Parse a JSON array into an array of variants; null unless ``text`` is exactly one array of objects."""
    wrapped = concat(lit("["), text, lit(',"'), _sentinel_value(text), lit('"]'))
    items = from_json(wrapped, ArrayType(VariantType()), _STRICT_JSON_OPTIONS)
    elements = _item_before_sentinel(
        items, lambda item: string_or_null(item) == _sentinel_value(text)
    ).try_cast("array<variant>")
    return chain_expressions(
        elements, lambda parsed: when(forall(parsed, _is_object), parsed)
    )


def _is_object(value: Column) -> Column:
    return schema_of_variant(value).startswith("OBJECT")


def as_text(value: Column) -> Column:
    """Convert a JSON value to text: strings unescaped, whole numbers in any notation as digits, JSON null as null."""
    text = value.try_cast("string")
    number = value.try_cast("double")
    is_integral = (
        text.contains(".")
        & (schema_of_variant(value) == "DOUBLE")
        & (number == rint(number))
    )
    return when(is_integral, format_string("%.0f", number)).otherwise(text)


def string_or_null(value: Column) -> Column:
    """Return the unescaped JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_or_null(value: Column) -> Column:
    """Return a finite JSON number as a double, or null for any other value."""
    return when(
        schema_of_variant(value) != "STRING", parse_number(value.try_cast("string"))
    )


def extract_text_field(column: str, field: str) -> Column:
    """Extract a top-level field from the JSON objects in ``column`` as a string."""
    return chain_expressions(parse_object(col(column), [field])[field], as_text)


def to_json_text(*fields: Column | str) -> Column:
    """Serialise columns to a JSON object, with explicit nulls and UTC timestamps at microsecond precision."""
    return to_json(struct(*fields), JSON_OUTPUT_OPTIONS)
