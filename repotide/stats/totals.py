"""Long-format statistics shared by batch and streaming jobs.

In long format, each group (usually an hour) has one row per extension with the five
`TOTAL_COLUMNS`, and one row with a null extension that holds `total_commits`. A single aggregation
produces both and covers commits without files. Map-side partial aggregation mitigates the skew
from the current hour, which is a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.commits import (
    COMMITTER_DATE,
    COUNTED_STATUSES,
    file_extension,
    status_indicators,
)
from repotide.functions.counts import coalesce_empty_array, coalesce_zero, sums
from repotide.functions.times import HOUR, period_start

TOTAL_COLUMNS = ("additions", "deletions", *COUNTED_STATUSES)
TOTALS_SCHEMA = ", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)


def has_committer_date() -> Column:
    """Return whether a commit has the committer date required for hourly bucketing."""
    return F.col(COMMITTER_DATE).isNotNull()


def select_commit_hours(commits: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `hour_start`, `files` and `columns` from commits that have a committer date."""
    hour_start = period_start(COMMITTER_DATE, HOUR).alias("hour_start")
    return commits.filter(has_committer_date()).select(hour_start, "files", *columns)


def aggregate_long_totals(
    commits: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate commits, each one row with a `files` array, into long-format totals by `keys`."""
    # Prepend a null sentinel whose row counts the commit itself.
    entries = F.posexplode(F.array_prepend(coalesce_empty_array("files"), F.lit(None)))
    is_file, file = F.col("entry") > 0, F.col("file")
    return (
        commits.select(*keys, entries.alias("entry", "file"))
        .select(
            *keys,
            F.when(is_file, file_extension(file["filename"])).alias("extension"),
            (~is_file).cast("long").alias("total_commits"),
            *_file_total_columns(file),
        )
        .groupBy(*keys, "extension")
        .agg(*sums("total_commits", *TOTAL_COLUMNS), *aggregates)
    )


def nest_totals(
    totals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Nest long-format totals by `keys` into `total_commits` and a sorted `files_edited` array."""
    extension = F.col("extension")
    entry = F.when(
        extension.isNotNull(), F.struct(extension.alias("name"), *TOTAL_COLUMNS)
    )
    return totals.groupBy(*keys).agg(
        *aggregates,
        *sums("total_commits"),
        F.sort_array(F.collect_list(entry)).alias("files_edited"),
    )


def explode_documents(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode documents into one row per extension, each with the document's `total_commits`.

    A document without files yields one row with a null extension and zero file totals.
    """
    entries = documents.select(*keys, "total_commits", F.inline_outer("files_edited"))
    metrics = [coalesce_zero(name).alias(name) for name in TOTAL_COLUMNS]
    return entries.select(
        *keys, F.col("name").alias("extension"), "total_commits", *metrics
    )


def explode_by_extension(commits: DataFrame) -> DataFrame:
    """Explode each commit into one row per `extension` in `files`, with `file_count` and totals.

    A commit without files yields one row with a null extension and null totals. `is_first` flags
    exactly one row per commit. Totals are computed within each commit's row to avoid a shuffle.
    """
    metrics = ("file_count", *TOTAL_COLUMNS)

    def build_file_entry(file: Column) -> Column:
        extension = file_extension(file["filename"]).alias("extension")
        return F.struct(
            extension, F.lit(1).alias("file_count"), *_file_total_columns(file)
        )

    def sum_for_extension(extension: Column) -> Column:
        return F.aggregate(
            F.filter("files", lambda file: file["extension"] == extension),
            F.struct(*[F.lit(0).cast("long").alias(name) for name in metrics]),
            lambda acc, file: F.struct(*[(acc[c] + file[c]).alias(c) for c in metrics]),
            lambda acc: F.struct(
                extension.alias("extension"), *[acc[c].alias(c) for c in metrics]
            ),
        )

    entries = commits.withColumn(
        "files", F.transform(coalesce_empty_array("files"), build_file_entry)
    )
    extension_totals = F.transform(
        F.array_distinct("files.extension"), sum_for_extension
    )
    passthrough_columns = commits.drop("files").columns
    exploded_df = entries.select(
        *passthrough_columns,
        F.posexplode_outer(extension_totals).alias("index", "totals"),
    )
    return exploded_df.select(
        *passthrough_columns,
        "totals.*",
        (coalesce_zero("index") == 0).alias("is_first"),
    )


def _file_total_columns(file: Column) -> list[Column]:
    return [
        coalesce_zero(file["additions"]).alias("additions"),
        coalesce_zero(file["deletions"]).alias("deletions"),
        *status_indicators(file["status"]),
    ]
