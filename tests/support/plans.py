"""Helpers for inspecting the Spark physical plans of an operator's intermediate tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def capture_physical_plans(compute: Callable[[], DataFrame]) -> str:
    """Return the physical plans of every DataFrame that `compute` writes or returns."""
    get_writer = DataFrame.write.fget

    def explain_and_get_writer(df: DataFrame):
        df.explain()
        return get_writer(df)

    with redirect_stdout(StringIO()) as plans:
        with patch.object(DataFrame, "write", property(explain_and_get_writer)):
            result_df = compute()
        result_df.explain()
    return plans.getvalue()
