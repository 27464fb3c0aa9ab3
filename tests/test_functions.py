"""Tests for parsing and formatting timestamps, numbers and JSON."""

from datetime import datetime, timezone

from pyspark.sql.functions import array_size, col, unix_micros

from paylens.functions.json_text import (
    as_text,
    parse_object,
    parse_object_array,
    extract_text_field,
)
from paylens.functions.numbers import (
    parse_number,
    format_plain_decimal,
    format_signed_percent,
)
from paylens.functions.times import parse_time
from tests.builders import make_df


def evaluate(spark, expression, inputs, data_type: str = "string") -> dict:
    df = make_df(spark, [{"x": value} for value in inputs], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def epoch_micros(*parts: int) -> int:
    return round(datetime(*parts, tzinfo=timezone.utc).timestamp() * 1e6)


def test_parse_time_parses_supported_formats_as_utc(spark):
    expected = {
        "2026-04-03": epoch_micros(2026, 4, 3),
        "2026-04-03 09:15:07": epoch_micros(2026, 4, 3, 9, 15, 7),
        "2026-04-03T09:15:07.25Z": epoch_micros(2026, 4, 3, 9, 15, 7, 250_000),
        "04/03/2026 09:15": epoch_micros(2026, 4, 3, 9, 15),
        "29 Feb 2024 23:59:59": epoch_micros(2024, 2, 29, 23, 59, 59),
    }
    invalid = [
        "2026-4-3",
        "2026-02-29",
        "2026-04-03Z",
        "2026-04-03 09:15",
        "2026-04-03 09:15:07+01:00",
        "now",
    ]
    invalid += [
        "2026-04-03\n",
        "13/01/2026 09:15",
        "03 APR 2026 09:15:07",
        "31 Apr 2026 09:15:07",
        "0000-01-01",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, unix_micros(parse_time(col("x"))), expected) == expected


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    expected = {"-12.5": -12.5, "+3": 3.0, "1.2E+03": 1200.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", " 1", "1f", "1,000", ".5", "٣", ""]
    )
    assert evaluate(spark, parse_number(col("x")), expected) == expected


def test_format_plain_decimal_avoids_scientific_notation(spark):
    expected = {
        12500.0: "12500.0",
        1e7: "10000000.0",
        12345678.9: "12345678.9",
        -1.25e-5: "-0.0000125",
        0.0: "0.0",
    }
    assert (
        evaluate(spark, format_plain_decimal(col("x")), expected, "double") == expected
    )


def test_format_signed_percent_includes_sign(spark):
    expected = {0.25: "+25.0%", -1.0: "-100.0%", None: None}
    assert (
        evaluate(spark, format_signed_percent(col("x")), expected, "double") == expected
    )


def test_parse_object_requires_exactly_one_valid_json_object(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '[{"a":1}]',
        "null",
        "",
    ]
    expected = dict.fromkeys([*malformed, None], False) | dict.fromkeys(
        ["{}", ' {"a":1,"a":2}\n'], True
    )
    assert (
        evaluate(spark, parse_object(col("x"), ["a"]).isNotNull(), expected) == expected
    )


def test_extract_text_field_returns_strings(spark):
    expected = {'{"a":200}': "200", '{"a":"\\u00e9"}': "é"}
    expected |= {
        '{"a":""}': "",
        '{"a":null}': None,
        '{"A":"x"}': None,
        '{"b":{"a":1}}': None,
    }
    assert evaluate(spark, extract_text_field("x", "a"), expected) == expected


def test_as_text_formats_whole_numbers_as_integer_strings(spark):
    expected = {
        '{"a":200}': "200",
        '{"a":200.0}': "200",
        '{"a":"200.0"}': "200.0",
        '{"a":null}': None,
    }
    expected |= {
        '{"a":2E2}': "200",
        '{"a":1.2E20}': "120000000000000000000",
        '{"a":25E-1}': "2.5",
    }
    assert (
        evaluate(spark, as_text(parse_object(col("x"), ["a"])["a"]), expected)
        == expected
    )


def test_parse_object_array_accepts_only_arrays_of_objects(spark):
    expected = {
        "[]": 0,
        "[{},{}]": 2,
        "[{},1]": None,
        "[{},null]": None,
        "[{}": None,
        "{}": None,
        "[{}] []": None,
    }
    assert (
        evaluate(spark, array_size(parse_object_array(col("x"))), expected) == expected
    )
