"""Build packed training sequences from raw documents: clean, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``sf_dir`` is the directory
containing ``documents.parquet`` and ``benchmark.parquet``. All stages except the last preserve the input columns.

Texts are never truncated, and empty input yields empty output. Columns other than ``doc_id`` and ``text`` pass through
regardless of their names or nulls, except that ``n_chars`` is updated when a text changes. The smaller id wins ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.llm.corpus import stage
from paylens.llm.decontamination import drop_contaminated
from paylens.llm.near_dedup import drop_near_duplicates
from paylens.llm.paragraph_dedup import drop_duplicate_paragraphs
from paylens.llm.quality import filter_by_quality
from paylens.llm.queries import read_table, build_training_sequences


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop documents that lose too much text or are repetitive, too short or null."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group, one copy of duplicate rows, and all rows without words or id."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long paragraphs and passages also found under a smaller id. Drop only documents that lose every word."""
    return drop_duplicate_paragraphs(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item; null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack into 4,096-token sequences; a null text yields only its end-of-text token."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order. Each result is written as Parquet to the shared directory and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
