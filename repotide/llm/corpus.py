"""Read corpus tables and prepare the `doc_id` and `text` columns used by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.sources.tables import get_table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) or
    `benchmark` (item_id, text), including any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def has_words(text: Column) -> Column:
    """Return whether `text` contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def select_text_columns(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid collisions with operator columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )
