"""Named queries that apply each corpus operator to a full table with default settings."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.corpus import read_corpus
from repotide.llm.decontamination import find_leaks
from repotide.llm.html_extraction import extract_main_text
from repotide.llm.jaccard_join import find_near_duplicate_groups
from repotide.llm.language_id import identify_languages, train_language_model
from repotide.llm.line_dedup import remove_duplicate_lines
from repotide.llm.mixing import mix_sources, profile_documents
from repotide.llm.quality import assess_quality
from repotide.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from repotide.llm.token_counts import longest_prefix_within, count_prefix_tokens
from repotide.llm.warc import extract_page_id, read_archives, write_archives
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import new_work_dir

CONTEXT_TOKENS = 2048
FOLDS = 5

# Reference DuckDB SQL over the input tables, defining the expected output of two of the queries.
_SQL = resources.files(__package__) / "sql"
NGRAM_JACCARD_JOIN_SQL = (_SQL / "ngram_jaccard_join.sql").read_text("utf-8")
WARC_ROUND_TRIP_SQL = (_SQL / "warc_round_trip.sql").read_text("utf-8")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    documents = remove_duplicate_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return documents.select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of all tokens, flattening the source, language and topic distributions."""
    return mix_sources(profile_documents(read_corpus(spark, data_dir)))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and find its truncation point for a 2,048-token context."""
    return count_prefix_tokens(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality using word statistics and compression ratios."""
    return assess_quality(read_corpus(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read the records back."""
    archives = write_archives(
        read_corpus(spark, data_dir, "pages"), new_work_dir(spark, "warc")
    )
    is_response = F.col("record_type") == "response"
    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    return read_archives(archives).select(
        extract_page_id("warc-record-id").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(F.col("declared_sha1"))
        .alias("payload_digest"),
        "record_type",
        extract_page_id("warc-refers-to").alias("refers_to"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans as `kind:start:end`, without exposing the values."""
    documents = read_corpus(spark, data_dir)
    rank = F.array_position(F.lit([rule.kind for rule in DEFAULT_RULES]), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "kind", "end")
    doc_spans = (
        find_secrets(documents)
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("found"))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter(
            F.coalesce("found", F.array()), lambda span: span.kind.isin(*kinds)
        )

    def format_spans(rules: tuple) -> Column:
        spans = F.sort_array(filter_spans(*[rule.kind for rule in rules]))
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return lookup_join(documents.select("doc_id"), doc_spans, ["doc_id"]).select(
        "doc_id",
        *[
            F.size(filter_spans(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ],
        F.sha2(format_spans(BASE_RULES), 256).alias("base_sha256"),
        format_spans(DEFAULT_RULES).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict each one's language mix."""
    documents = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    documents = read_corpus(spark, data_dir)
    leaks = find_leaks(documents, read_corpus(spark, data_dir, "benchmark"))
    doc_leaks = leaks.groupBy("doc_id").agg(
        F.max("similarity").alias("similarity"),
        F.collect_list("item_id").alias("item_ids"),
    )
    return lookup_join(documents.select("doc_id"), doc_leaks, ["doc_id"]).select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
