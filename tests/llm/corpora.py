"""Small test corpora and reference implementations. All texts in this module are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

from paylens.llm.queries import TABLE_SCHEMAS

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "kept",
    "row_key",
    "salt",
    "shard",
    "variant",
    "words",
    "carried_3",
    "a.b",
    "n_words",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def get_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def generate_text(seed, n_words):
    """Generate ``n_words`` random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (index % 10 == 9 or index == n_words - 1)
        for index, word in enumerate(words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (2, None),
    (3, ""),
    (4, " \n\t\r "),
    (5, generate_text(1, 80)),
    (6, generate_text(2, 30_000)),
    (7, generate_text(3, 70)),
    (7, generate_text(4, 70)),
    (8, "One"),
    (9, "Größe İ 漢字 😀 nul\0byte é " + "x" * 5_000),
    (-(2**63), generate_text(5, 60)),
    (2**63 - 2, generate_text(5, 60) + "\n" + generate_text(6, 60)),
    (None, generate_text(3, 70)),
    (None, None),
]


def documents(spark, rows, n_partitions=3):
    """Build a documents DataFrame with extra columns that test for name collisions."""
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]],
        pa.schema({"doc_id": "int64", "text": "string"}),
    )
    docs_df = spark.createDataFrame(table).coalesce(n_partitions)
    extra_columns = (
        lit(i if i % 2 else None).cast("int").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMNS)
    )
    return docs_df.select(
        "*", length("text").cast("long").alias("n_chars"), *extra_columns
    )


def collect_row_counts(df, *columns):
    """Collect the selected columns as a Counter of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def find_component_ids(sets, threshold_pct=80):
    """Return the minimum ID in each (id, set) pair's connected component, using exact all-pairs Jaccard similarity."""
    inverted_index = defaultdict(list)
    for index, (doc_id, members) in enumerate(sets):
        for member in members if doc_id is not None else ():
            inverted_index[member].append(index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (left, right)
        for (left, right), n_shared in overlaps.items()
        if 100 * n_shared
        >= threshold_pct * (len(sets[left][1]) + len(sets[right][1]) - n_shared)
    ]
    labels = [doc_id for doc_id, _ in sets]
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
