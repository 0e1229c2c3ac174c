"""Shared reporting, output and quarantine helpers for jobs."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import tsv_line
from millrace.plans.checkpoints import attach_observation

Report = dict[str, Any]


def write_parquet(df: DataFrame, path: str) -> int:
    """Write a DataFrame as Parquet to a new directory and return the row count."""
    observed_df, observation = attach_observation(df, written=F.count("*"))
    observed_df.write.parquet(path)
    return observation.get["written"]


def quarantine_path(output: str) -> str:
    """Return the quarantine directory for an output path."""
    return f"{output.rstrip('/')}-rejected"


def quarantine_rows(invalid_df: DataFrame, output: str) -> int:
    """Write invalid rows to the quarantine directory for ``output`` and return the row count."""
    return write_parquet(invalid_df, quarantine_path(output))


def export_and_report(df: DataFrame, output: str, export_path: str | None) -> Report:
    """Build a streaming job's report, also exporting its table to a new directory if ``export_path`` is set."""
    return {"output": output} | (
        {"rows_exported": write_parquet(df, export_path)} if export_path else {}
    )


def first_lines(sorted_df: DataFrame, count: int) -> list[str]:
    """Collect the first ``count`` rows as TSV lines to preview in a report."""
    return [
        line
        for (line,) in sorted_df.limit(count)
        .select(tsv_line(sorted_df.schema))
        .collect()
    ]
