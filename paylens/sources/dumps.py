"""Read and validate nightly CSV dumps line by line so that every input line can be accounted for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    xxhash64,
)

from paylens.errors import InputError
from paylens.functions.binding import chain_expressions, expand_struct
from paylens.functions.times import utc_day
from paylens.session import scratch_table
from paylens.sources.schemas import DUMP_LINES, TRANSACTIONS
from paylens.sources.transactions import has_value, parse_field

FULL_LAYOUT = tuple(TRANSACTIONS.names)
MONEY_COLUMNS = ("transaction_amount", "amount_due_merchant", "msc")
REQUIRED_FIELDS = ("id", "transaction_time", *MONEY_COLUMNS)
SKIPPED, ACCEPTED = "skipped", "accepted"
REJECT_REASONS = ("bad_shape", "bad_id", "bad_time")

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Parsing all fields in one step would generate code too large for the JVM to compile.
_FIELDS_PER_STEP = 4


def read_dump_files(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Read every line of the files in ``dump_dir``, with its line number and its file's parsed ``header``.

    ``dump_file`` is ``<full path>#<content fingerprint>``, so neither a same-named file in another directory nor
    a file with changed content is mistaken for one already processed. ``dump_date`` is the ``yyyyMMdd`` in the
    file name, falling back to the modification date. The header is the file's first non-empty line.
    """
    file_name_date = try_to_date(
        regexp_extract("_metadata.file_name", r"(\d{8})", 1), "yyyyMMdd"
    )
    try:
        raw = spark.read.text(dump_dir)
    except AnalysisException as error:
        raise InputError(
            f"Cannot read dumps from {dump_dir}: {error.getCondition()}"
        ) from error
    lines = scratch_table(
        raw.select(
            col("_metadata.file_path").alias("path"),
            coalesce(file_name_date, utc_day("_metadata.file_modification_time")).alias(
                "dump_date"
            ),
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("sequence"),
        )
    )
    enriched = lines.join(scratch_table(_get_split_metadata(lines)), ["path", "split"])
    return enriched.withColumn("line_id", col("sequence") + col("shift")).select(
        *DUMP_LINES.names, "header"
    )


def _get_split_metadata(lines: DataFrame) -> DataFrame:
    """Return each split's file identifier, header and ``shift``, the offset from ``sequence`` to the line number."""
    line_text = col("line_text")
    file_window = Window.partitionBy("path")
    splits = lines.groupBy("path", "split").agg(
        count("*").alias("lines"),
        F.min("sequence").alias("first"),
        F.sum(xxhash64(line_text).cast("decimal(20)")).alias("checksum"),
        F.min(when(line_text != "", struct("split", "sequence", line_text))).alias(
            "opening"
        ),
    )
    fingerprint = F.hex(xxhash64(F.sum("checksum").over(file_window)))
    return splits.withColumn("opening", F.min("opening").over(file_window)).select(
        "path",
        "split",
        concat_ws("#", "path", fingerprint).alias("dump_file"),
        (
            F.sum("lines").over(file_window.orderBy("split"))
            - col("lines")
            - col("first")
            + 1
        ).alias("shift"),
        chain_expressions(
            _split_csv_line(col("opening.line_text")), _parse_header
        ).alias("header"),
    )


def _parse_header(names: Column) -> Column:
    """Return a struct of the header's first field name, field count, payment column indices and validation error."""
    missing_columns = array_except(lit(list(REQUIRED_FIELDS)), names)
    known_columns = F.filter(names, lambda name: name.isin(*FULL_LAYOUT))
    error = (
        when(names.isNull(), "bad_header: malformed")
        .when(
            size(missing_columns) > 0,
            concat(lit("bad_header: lacks "), array_join(missing_columns, ", ")),
        )
        .when(
            size(known_columns) > size(array_distinct(known_columns)),
            "bad_header: repeats a column",
        )
    )
    indices = transform(
        lit(list(FULL_LAYOUT)),
        lambda name: (array_position(names, name) - 1).cast("int"),
    )
    first_field = get(names, 0).alias("first")
    field_count = size(names).alias("width")
    return struct(
        first_field, field_count, indices.alias("places"), error.alias("fault")
    )


def parse_dump_lines(
    lines: DataFrame, layout: Sequence[str] = FULL_LAYOUT
) -> DataFrame:
    """Parse each line into typed payment columns and add an ``outcome``: skipped, accepted or a reject reason.

    Lines from :func:`read_dump_files` use their file's header. Otherwise, ``layout`` lists the fields in order.
    Missing payment columns become null and unknown fields are ignored. An invalid header rejects all non-empty lines.
    ``coerced_dates`` and ``coerced_amounts`` count the line's values that were present but could not be parsed.
    """
    if "header" not in lines.columns:
        if set(REQUIRED_FIELDS) - set(layout):
            raise InputError(f"A layout must include {REQUIRED_FIELDS}")
        indices = [layout.index(name) if name in layout else -1 for name in FULL_LAYOUT]
        header = {
            "first": layout[0],
            "width": len(layout),
            "places": indices,
            "fault": lit(None).cast("string"),
        }
        lines = lines.withColumn(
            "header",
            struct(*[lit(value).alias(name) for name, value in header.items()]),
        )
    raw_fields = chain_expressions(
        _split_csv_line(col("line_text")),
        lambda fields: when(size(fields) == col("header.width"), fields),
    )
    # End each step with a generator so that Spark cannot inline and re-evaluate it in the next step or a later filter.
    parsed = lines.withColumn("_texts", explode(array(raw_fields)))
    for start in range(0, len(FULL_LAYOUT), _FIELDS_PER_STEP):
        names = FULL_LAYOUT[start : start + _FIELDS_PER_STEP]
        values = [parse_field(_get_raw_field(name), name).alias(name) for name in names]
        parsed = parsed.select("*", expand_struct(struct(*values)))
    validation_columns = {
        "outcome": _classify_line(),
        "coerced_dates": _count_unparseable_fields("settlement_date", "due_date"),
        "coerced_amounts": _count_unparseable_fields(*MONEY_COLUMNS),
    }
    return parsed.withColumns(validation_columns).drop("header", "_texts")


def _get_raw_field(name: str) -> Column:
    return get("_texts", col("header.places")[FULL_LAYOUT.index(name)])


def _count_unparseable_fields(*names: str) -> Column:
    """Count the given fields that have a raw value but failed to parse."""
    return sum(
        (
            (col(name).isNull() & has_value(_get_raw_field(name))).cast("int")
            for name in names
        ),
        lit(0),
    )


def _classify_line() -> Column:
    line = col("line_text")
    header = col("header")
    is_id_null = col("id").isNull()
    is_header = substring_index(line, ",", 1).isin(
        header["first"], format_string('"%s"', header["first"])
    )
    return (
        when(line == "", SKIPPED)
        .when(header["fault"].isNotNull(), header["fault"])
        .when(is_id_null & is_header, SKIPPED)
        .when(col("_texts").isNull(), "bad_shape")
        .when(is_id_null, "bad_id")
        .when(_count_unparseable_fields("transaction_time") > 0, "bad_time")
        .otherwise(ACCEPTED)
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it is malformed.

    Spark's CSV reader is unsuitable here: it accepts stray quotes and wrong field counts, and drops NUL characters.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),")), unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, fields)


def is_loaded() -> Column:
    """Return whether a parsed line was accepted as a payment."""
    return col("outcome") == ACCEPTED


def is_rejected() -> Column:
    """Return whether a parsed line should be quarantined."""
    return ~col("outcome").isin(SKIPPED, ACCEPTED)


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted payments with their source file, dump date and line number."""
    return parsed.filter(is_loaded()).select(
        "dump_file", "dump_date", "line_id", *FULL_LAYOUT
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their reject reasons."""
    return parsed.filter(is_rejected()).select(
        *DUMP_LINES.names, col("outcome").alias("reject_reason")
    )


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, plus missing timestamps, coerced values and duplicate IDs in accepted lines."""
    outcome = col("outcome")
    is_accepted = outcome == ACCEPTED
    return parsed.groupBy("dump_file").agg(
        count("*").alias("line_count"),
        *[
            count_if(outcome == name).alias(name)
            for name in (SKIPPED, *REJECT_REASONS, ACCEPTED)
        ],
        count_if(is_accepted & col("transaction_time").isNull()).alias("missing_times"),
        *[
            F.sum(when(is_accepted, col(name)).otherwise(0)).alias(name)
            for name in ("coerced_dates", "coerced_amounts")
        ],
        (count_if(is_accepted) - count_distinct(when(is_accepted, col("id")))).alias(
            "repeated_ids"
        ),
    )
