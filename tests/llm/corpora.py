"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc version size draw pattern row document shard block count feature digest weight spans kept tokens before "
    "payload number vector node"
).split()

Documents = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}" + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit("other")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that test for name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return add_conflicting_columns(spark.createDataFrame(pa.table(columns)).coalesce(3))


def make_corpus_df(spark: SparkSession, documents: Documents) -> DataFrame:
    return table(spark, documents, doc_id=pa.int64(), text=pa.string())


def run_sql(sql: str, folder: str, **views: str) -> pa.Table:
    with duckdb.connect() as connection:
        for view, table_name in views.items():
            connection.read_parquet(
                str(Path(folder) / f"{table_name}.parquet")
            ).create_view(view)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def brute_force_deduplicate_windows(
    documents: Documents, window_size: int
) -> dict[int, list[str]]:
    """Return each document's words after removing every sliding window that duplicates an earlier one."""
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(documents):
        words, removed_indices = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return words_by_doc


def brute_force_similarity_groups(
    documents: Documents, shingle_size: int = 5, threshold_pct: int = 80
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, component ID and link count using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in documents:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if (
            overlap := len(shingles[left] & shingles[right])
        ) and 100 * overlap >= threshold_pct * len(shingles[left] | shingles[right]):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            if components[left] is not components[right]:
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    }
