"""Job for running a named query on a directory of Parquet tables."""

from pyspark.sql import SparkSession

from millrace.jobs.reports import Report, write_parquet
from millrace.queries.catalog import QUERIES


def query(spark: SparkSession, name: str, tables: str, output: str) -> Report:
    """Run a named query from millrace.queries and write its result to Parquet."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(QUERIES))}"
        )
    return {"rows_written": write_parquet(QUERIES[name](spark, tables), output)}
