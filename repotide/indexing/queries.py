"""Named queries for the document index. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE
from repotide.functions.counts import array_length
from repotide.indexing import documents, failures
from repotide.plans.lineage import new_work_dir
from repotide.sources.tables import read_table, get_table_path


def commit_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export commits as JSON documents, and read their main fields back.

    Returns one row per commit delivery. `document` holds the full commit, with `_id` renamed to
    `idd` because document stores reserve that name.
    """
    output = new_work_dir(spark, "commit-documents")
    documents.run_commit_export(
        spark, get_table_path(data_dir, "commits"), output, batch="history"
    )
    schema = documents.rename_reserved_field(
        read_table(spark, data_dir, "commits")
    ).schema
    return documents.read_documents(
        documents.document_index(spark, output), schema
    ).select(
        "record_id",
        "document",
        F.col(documents.RENAMED_FIELD)["oid"].alias("oid"),
        "sha",
        F.col(COMMITTER_DATE).alias("committer_date"),
        "commit.message",
        array_length("files").alias("file_count"),
    )


def sink_failure_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry, drop or report each failed index request.

    Returns one row per request, classified by its latest attempt: retried if the index was
    overloaded, dropped if the document could not be parsed, and otherwise reported.
    """
    log_path = get_table_path(data_dir, "sink_failures")
    output = new_work_dir(spark, "failures")
    return failures.run_failure_policy(spark, log_path, output, batch="history").select(
        "request_id",
        "index_name",
        "attempts",
        "first_failed_at",
        "status_code",
        "action",
    )
