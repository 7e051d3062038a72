"""Helpers for building and writing test input tables. Omitted fields default to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.sources.schemas import TABLES
from repotide.sources.tables import get_table_path

# A Monday.
START = datetime(2024, 3, 4, tzinfo=UTC)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from `rows` using the named input table's schema."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table]))
    )


def make_df(spark: SparkSession, table: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame from `rows` using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            get_table_path(str(folder), table),
        )
    return str(folder)


def add_file(folder: Path, table: str, rows: Sequence[Mapping]) -> str:
    """Write `rows` to a new Parquet file in `folder/table` and return that directory."""
    table_dir = folder / table
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / f"_{filename}")
    (table_dir / f"_{filename}").rename(table_dir / filename)
    return str(table_dir)


def commit(
    record_id: int,
    sha: str = "a",
    arrived: float = 0,
    dated: float | None = 0,
    repo: str | None = "acme/app",
    by: tuple[str | None, str | None] = ("Ann Lee", "ann@acme.example"),
    **fields: object,
) -> dict:
    """Build a commit row. `arrived` and `dated` are offsets in minutes from `START`."""
    committer = {
        "name": by[0],
        "email": by[1],
        "date": None if dated is None else at(dated),
    }
    return {
        "record_id": record_id,
        "arrived_at": at(arrived),
        "sha": sha,
        "url": repo and f"https://forge.example/repos/{repo}/commits/{sha}",
        "commit": {"author": committer, "committer": committer},
        **fields,
    }


def push(
    push_id: int,
    shas: Sequence[str] = (),
    arrived: float = 0,
    created: float = 0,
    repo: str = "acme/app",
    **payload: object,
) -> dict:
    """Build a push row. `arrived` and `created` are offsets in minutes from `START`."""
    payload_defaults = {"size": len(shas), "commits": [{"sha": sha} for sha in shas]}
    return {
        "record_id": push_id,
        "event_id": push_id,
        "arrived_at": at(arrived),
        "created_at": at(created),
        "repo_id": 1,
        "repo": {"name": repo},
        "payload": {"push_id": push_id, **payload_defaults, **payload},
    }


def changed(
    name: str, additions: int = 1, deletions: int = 0, status: str = "modified"
) -> dict:
    """Build an entry for a commit's `files` array."""
    return {
        "filename": name,
        "status": status,
        "additions": additions,
        "deletions": deletions,
    }
