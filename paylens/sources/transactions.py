"""Load payments from CSV or Parquet files into the declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    nanvl,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

from paylens.errors import InputError
from paylens.functions.numbers import parse_integer, parse_number
from paylens.functions.times import parse_time
from paylens.sources.schemas import DATE, DOUBLE, FLAG, LONG, TEXT, TIME, TRANSACTIONS

# Strings that represent null in exported files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

REQUIRED_COLUMNS = ("id", "transaction_time", "transaction_amount")
CSV_DIALECT = {"quote": '"', "escape": '"'}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Unparseable values become null."""
    if data_type == FLAG:
        return when(lower(text) == "true", True).when(lower(text) == "false", False)
    parser = {TIME: parse_time, DOUBLE: parse_number, LONG: parse_integer}.get(
        data_type
    )
    return parser(text) if parser else text


def has_value(text: Column) -> Column:
    """Return whether a CSV field is neither null nor a null token."""
    return text.isNotNull() & ~text.isin(*NULL_TOKENS)


def parse_field(text: Column, name: str) -> Column:
    """Parse a CSV field into its type in the transactions schema."""
    if TRANSACTIONS[name].dataType != TEXT:
        return parse_as(text, TRANSACTIONS[name].dataType)
    # Spreadsheets and dataframe exports turn the status code 200 into 200.0.
    value = regexp_replace(text, r"\A(\d+)\.0\z", "$1") if name == "status" else text
    return when(has_value(text), value)


def conform_to_schema(
    raw_df: DataFrame, strict: bool = True, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Conform a DataFrame of payments to the declared schema.

    Strings are parsed, NaN becomes null, missing optional columns are added as nulls and extra columns pass through.
    With ``strict``, an unparseable event time fails the job rather than becoming null.
    """
    missing = [name for name in required if name not in raw_df.columns]
    if missing:
        raise InputError(f"The payments lack the columns {missing}")
    source_types = {field.name: field.dataType for field in raw_df.schema}
    typed_cols = [
        _conform_column(name, source_types.get(name), strict).alias(name)
        for name in TRANSACTIONS.names
    ]
    return raw_df.select(
        *typed_cols,
        *[f"`{name}`" for name in raw_df.columns if name not in TRANSACTIONS.names],
    )


def _conform_column(name: str, source_type: DataType | None, strict: bool) -> Column:
    target_type = TRANSACTIONS[name].dataType
    value = col(name)
    if source_type is None:
        return lit(None).cast(target_type)
    if target_type == DOUBLE and source_type != TEXT:
        return nanvl(value.cast(DOUBLE), lit(None))
    if source_type == target_type:
        return value
    text = value.cast(TEXT)
    parsed = parse_field(text, name)
    if (
        strict
        and name == "transaction_time"
        and source_type not in (DATE, TimestampNTZType())
    ):
        parse_error = raise_error(concat(lit("Unreadable transaction_time: "), text))
        return coalesce(parsed, when(has_value(text), parse_error))
    return parsed


def read_payment_files(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read payments from a file, directory or glob pattern, keeping the source columns.

    ``file_format`` is any Spark source. It defaults to CSV with a header for paths ending in ``.csv`` or
    ``.csv.gz`` and to Parquet otherwise.
    """
    file_format = file_format or (
        "csv" if path.endswith((".csv", ".csv.gz")) else "parquet"
    )
    try:
        if file_format != "csv":
            return spark.read.format(file_format).load(path)
        raw_df = spark.read.csv(path, header=True, enforceSchema=False, **CSV_DIALECT)
    except AnalysisException as error:
        raise InputError(
            f"Cannot load payments from {path}: {error.getCondition()}"
        ) from error
    string_cols = [
        field.name
        for field in TRANSACTIONS
        if field.dataType == TEXT and field.name in raw_df.columns
    ]
    return raw_df.withColumns(
        {name: parse_field(col(name), name) for name in string_cols}
    )


def load_transactions(
    spark: SparkSession, path: str, file_format: str | None = None, strict: bool = True
) -> DataFrame:
    """Read payments with :func:`read_payment_files` and conform them to the schema, matching columns by name.

    Rows are not sorted; operators that depend on ordering sort their own input.
    """
    return conform_to_schema(read_payment_files(spark, path, file_format), strict)
