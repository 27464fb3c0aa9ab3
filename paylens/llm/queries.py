"""Queries that run each corpus operator with production settings on the tables in a data directory.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from paylens.files import create_temp_dir
from paylens.llm.corpus import stage
from paylens.llm.decontamination import flag_contaminated
from paylens.llm.lattice import load_vocabulary
from paylens.llm.licenses import scan_licenses
from paylens.llm.lm_scoring import score_documents
from paylens.llm.minhash import MinHash
from paylens.llm.near_dedup import find_near_duplicate_groups
from paylens.llm.packing import pack_documents
from paylens.llm.paragraph_dedup import deduplicate_paragraphs
from paylens.llm.quality import assess_quality
from paylens.llm.sharding import write_shards
from paylens.llm.suffix_dedup import remove_duplicate_substrings
from paylens.llm.url_filter import UrlRule, filter_urls, split_url
from paylens.session import get_shared_dir
from paylens.sources.catalog import input_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
NUM_SHARDS = 8
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
SCORING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shuffled shards with equal row counts and return a manifest of their records."""
    output_dir = f"{create_temp_dir(spark, get_shared_dir(spark))}/shards"
    text_bytes = coalesce("record.text", lit("")).cast("binary")
    return write_shards(
        read_table(spark, data_dir, "documents"), output_dir, NUM_SHARDS
    ).select(
        "record.doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50 or more words that duplicate text in an earlier document."""
    n_bytes_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return deduplicate_paragraphs(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size("spans") > 0).alias("has_repeats"),
        n_bytes_removed.alias("n_bytes_removed"),
        "n_paragraphs_removed",
        size("spans").cast("long").alias("n_spans"),
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    A page maps to the document whose id ends its URL path, and is bad if that document is labelled low quality or
    toxic. Other pages are unlabelled and get a negative surrogate join key to avoid skew.
    """
    pages = read_table(spark, data_dir, "pages")
    url_doc_id = regexp_extract(
        split_url(col("url"))[1], r"/(\d+)(\.html|/)?\z", 1
    ).try_cast("long")
    surrogate_key = xxhash64("page_id", "url").bitwiseOR(lit(-(1 << 63)))
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    doc_labels = stage(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    )
    labelled_pages = pages.withColumn(
        "doc_id", coalesce(url_doc_id, surrogate_key)
    ).join(doc_labels, "doc_id", "left")
    return filter_urls(labelled_pages, col("is_bad"), URL_RULES)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position, token ids and their checksum."""
    packed = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_training_sequences(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive licence and the names of all licences detected in it."""
    license_names = array_join(
        sort_array(array_distinct("matches.license")), ","
    ).alias("licenses")
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "*", size("matches").cast("long").alias("n_notices"), license_names
    ).drop("matches")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts and pass/fail result."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 90% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    vocabulary = load_vocabulary(tokenizer_path(SCORING_VOCABULARY))
    return score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, is_held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )
