"""The catalog of named queries, with reference SQL for those that have an exact result."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages with a `queries` module, whose public functions are the named queries.
SUBJECTS = (
    "feed",
    "analytics",
    "enrichment",
    "stats",
    "indexing",
    "integrity",
    "codebase",
    "activity",
    "graphs",
    "sketches",
    "models",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and the directory of input tables."""
    queries = {}
    for subject in SUBJECTS:
        module = importlib.import_module(f"repotide.{subject}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB SQL that computes expected results from the input tables, by query name.

    The statements are stored in each subject's `sql` directory, assume the UTC time zone, and favor
    readability over speed. A `-- uses: a, b` directive includes shared views from `plans/sql`.
    """
    statements = {}
    for subject in SUBJECTS:
        sql_dir = resources.files(f"repotide.{subject}") / "sql"
        for file in sql_dir.iterdir() if sql_dir.is_dir() else ():
            statements[file.name.removesuffix(".sql")] = with_shared_views(
                file.read_text("utf-8")
            )
    return dict(sorted(statements.items()))


def load_shared_view(name: str) -> str:
    """Load the SQL of a view shared by several reference queries."""
    return with_shared_views(
        (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
    )


def with_shared_views(statement: str) -> str:
    """Return `statement` with the shared views in its `-- uses:` directive prepended as CTEs."""
    directive = _USES_PATTERN.search(statement)
    if not directive:
        return statement
    ctes = ",\n".join(
        f"{name} as (\n{load_shared_view(name)})" for name in directive[1].split(", ")
    )
    return f"with {ctes}\nselect * from (\n{_USES_PATTERN.sub('', statement)})\n"
