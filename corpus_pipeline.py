"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Quality rules are evaluated per row. Later stages identify documents by `doc_id`: each decision
applies to all rows with that id, and null ids are treated as a single id. Additional columns pass
through unchanged regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.corpus import has_words, read_corpus
from repotide.llm.decontamination import find_leaks
from repotide.llm.jaccard_join import find_near_duplicate_groups
from repotide.llm.line_dedup import remove_duplicate_lines
from repotide.llm.mixing import mix_sources, profile_documents
from repotide.llm.quality import drop_low_quality
from repotide.llm.scratch import store_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    cleaned_df = remove_duplicate_lines(packed_df).filter(has_words(F.col("text")))
    unpacked_df = cleaned_df.select("row.*", "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return unpacked_df.select(*map(_quote_identifier, docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and deduplicate on `doc_id` and `text`.

    Documents with no words are retained.
    """
    duplicates_df = find_near_duplicate_groups(docs).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return (
        docs.join(duplicates_df, "doc_id", "anti")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are retained."""
    return _exclude_documents(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing toward a more uniform mix.

    A null source or language is treated as its own category.
    """
    return _exclude_documents(
        docs, mix_sources(profile_documents(docs)).filter(~F.col("selected"))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", sample_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each stage writes Parquet for the next stage to read."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("dropped.doc_id"))
    return docs.alias("docs").join(
        excluded_df.select("doc_id").alias("dropped"), join_condition, "anti"
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
