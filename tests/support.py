"""Test helpers for comparing results and reading job output."""

import gzip
import math
import os
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout, suppress
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.schemas import TABLES
from millrace.streaming.sinks import checkpoint_path


def sample_folder(name: str) -> str:
    """Return the path of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def collect_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        _normalize_value(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-14)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 relative tolerance for doubles."""
    actual, expected = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def reference_tokenize(text: str | None) -> list[str]:
    """Tokenize text into lowercase words without Spark."""
    return [word.lower() for word in regex.findall(r"\p{L}+", text or "")]


def write_file(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a file, gzipped if the suffix is ``.gz``, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def write_table(path: Path, rows: Iterable[tuple], schema: str) -> str:
    """Write tuples to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of a job's part files in filename order."""

    def read_part(part: Path) -> bytes:
        return (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )

    return (
        b"".join(map(read_part, sorted(Path(folder).glob("part-*"))))
        .decode()
        .split("\n")[:-1]
    )


def simulate_lost_commit(output: str, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a stream stopping after the write but before the commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(checkpoint_path(output), "commits", name).unlink()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final adaptive query execution (AQE) plan."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def measure_checkpoint_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the size in bytes of the files it adds to the session's checkpoint directory."""

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for folder, _, names in os.walk(spark.conf.get("spark.checkpoint.dir")):
            for path in (Path(folder, name) for name in names):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_file_sizes()
    job()
    return sum(
        size for path, size in get_file_sizes().items() if path not in existing_files
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return the total shuffle bytes written. It must be planned with AQE disabled."""

    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
