"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.sources.tables import get_table_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count doc kept kinds line lines n_tokens n_words numbers one original place row size
    slot topic version""".split()

_SYLLABLES = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate `num_words` words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(syllables, weights, k=length)) for length in lengths
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random word substitutions, deletions and insertions to `text`."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        replacement = [f"x{rng.randrange(10**6)}"] if rng.random() < 0.7 else []
        words[position : position + rng.randint(0 if replacement else 1, 1)] = (
            replacement
        )
    return " ".join(words)


def make_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from `rows`, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from `rows`, with extra columns to expose column name collisions."""
    return spark.createDataFrame(make_arrow_table(rows, schema)).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"create view {table} as from '{get_table_path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table()
