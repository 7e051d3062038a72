"""Read and write rows as JSON Lines documents in an append-only index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.sinks.dataset import Dataset
from repotide.sources.schemas import COMMITS_SCHEMA
from repotide.sources.tables import read_batch

# The field name reserved by document stores, and its replacement.
RESERVED_FIELD, RENAMED_FIELD = "_id", "idd"

# ISO 8601 in UTC with microseconds, the full precision of a Spark timestamp.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def run_commit_export(
    spark: SparkSession, commits: str, output: str, batch: str
) -> None:
    """Append stored commits to an index as JSON documents, unless `batch` was already written."""
    append_documents(
        read_batch(spark, commits, COMMITS_SCHEMA), document_index(spark, output), batch
    )


def rename_reserved_field(df: DataFrame) -> DataFrame:
    """Rename the top-level column reserved by the document store. Nested fields are unchanged."""
    return df.withColumnRenamed(RESERVED_FIELD, RENAMED_FIELD)


def to_json_document(df: DataFrame) -> DataFrame:
    """Serialize each row to a single line of JSON in the `document` column."""
    document = F.to_json(F.struct("*"), _JSON_OPTIONS)
    return rename_reserved_field(df).select(document.alias("document"))


def document_index(spark: SparkSession, output: str) -> Dataset:
    """Return the JSON Lines dataset at `OUTPUT/index`."""
    return Dataset(spark, f"{output}/index", "document string", "text")


def append_documents(df: DataFrame, index: Dataset, batch: str | None = None) -> None:
    """Append one document per row to `index`. Documents have no key and are never overwritten."""
    index.append(to_json_document(df), batch)


def read_documents(index: Dataset, schema: StructType | str) -> DataFrame:
    """Read each raw `document` from `index`, followed by its fields parsed with `schema`."""
    fields = F.from_json("document", schema, {**_JSON_OPTIONS, "mode": "FAILFAST"})
    return index.read().withColumn("fields", fields).select("document", "fields.*")
