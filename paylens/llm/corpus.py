"""Shared helpers for corpus operators: column selection, partition sizing and batched text processing with NumPy."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from typing import Generic, NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from paylens.llm.arrays import iter_run_batches, counts_to_offsets
from paylens.session import SHUFFLE_PARTITIONS, scratch_table, temporary_settings

T = TypeVar("T")

CHUNK_BYTES = 1 << 20
# Sentinel that sorts documents with a null id last.
MAX_DOC_ID = (1 << 63) - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


class CorpusSize(NamedTuple):
    """The document count and total text size in UTF-8 bytes."""

    rows: int
    bytes: int


class WorkerLocal(Generic[T]):
    """An object of bounded size that is broadcast to each worker once and cached across tasks.

    A plain broadcast pickles classes by reference, which would require this package on the executors.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> T:
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def compute_corpus_size(docs: DataFrame) -> CorpusSize:
    """Count documents and text bytes in a single scan."""
    return CorpusSize(
        *docs.agg(count("*"), coalesce(F.sum(octet_length("text")), lit(0))).first()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(spark.sparkContext.defaultParallelism, SHUFFLE_PARTITIONS.of(spark))


def compute_num_partitions(
    spark: SparkSession, size: CorpusSize, max_bytes: int
) -> int:
    """Return a partition count that averages at most ``max_bytes`` of text each and uses every shuffle task."""
    return max(
        1,
        math.ceil((size.bytes + 16 * size.rows) / max_bytes),
        min(size.rows, get_shuffle_partitions(spark)),
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result to shared storage and clean up its shuffle files.

    Downstream steps read the table, so losing an executor recomputes at most the current step.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch_table(df)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with invalid UTF-8 replaced by U+FFFD, and any ``extra_cols``."""
    text = make_valid_utf8(col("text").cast("string"))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def with_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text`, keeping all other columns under collision-free aliases."""
    aliases = _passthrough_aliases(docs)
    return select_id_and_text(
        docs.toDF(*aliases),
        *(alias for alias in aliases if alias.startswith("carried_")),
    )


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, rewritten: bool = False
) -> DataFrame:
    """Undo :func:`with_passthrough_columns`. If the text was ``rewritten``, recompute ``n_chars`` when present."""
    overrides = {"n_chars": length("text").cast("long")} if rewritten else {}
    alias_pairs = zip(_passthrough_aliases(docs), docs.columns)
    return df.select(
        [overrides.get(name, col(alias)).alias(name) for alias, name in alias_pairs]
    )


def row_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids; only duplicate rows share it."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_run_batches(
            counts_to_offsets(byte_lengths), chunk_bytes
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Mapping],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to each chunk, replacing ``text`` with the columns in ``schema`` and keeping all others."""
    passthrough_schema = df.drop("text").schema
    names = passthrough_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            derived = pa.RecordBatch.from_pydict(map_fn(chunk), schema)
            yield pa.record_batch(
                [*chunk.select(names).columns, *derived.columns],
                [*names, *schema.names],
            )

    return df.mapInArrow(
        map_batches, StructType([*passthrough_schema, *from_arrow_schema(schema)])
    )
