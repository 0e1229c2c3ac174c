"""Sort, limit and run-length encode numbered lines: ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import sortable_count
from millrace.plans.ranking import Order, number_rows, top_per_group
from millrace.plans.scans import first_after, last_before, scan, sum_after

FILE_ORDER = ("file_name", "line_no")


def text_order(reverse: bool = False, tie_breakers: Order = FILE_ORDER) -> Order:
    """Return sort keys for code point order. Tie-breakers let duplicate lines span several partitions."""
    return [F.desc("line_text") if reverse else F.asc("line_text"), *tie_breakers]


def sort_lines(lines: DataFrame, reverse: bool = False) -> DataFrame:
    """Sort lines globally across files, keeping duplicates, and return ``pos`` and ``line_text``."""
    return number_rows(lines, text_order(reverse)).select("pos", "line_text")


def prefilter_head_lines(lines: DataFrame, k: int) -> DataFrame:
    """Return a superset of each file's first ``k`` lines, using a filter that allows predicate pushdown.

    Line numbers are unique within a file, so the k-th is at most ``k`` plus the number of missing lines.
    """
    missing_counts = lines.groupBy("file_name").agg(
        (F.max("line_no") - F.count("*")).alias("missing")
    )
    sparsest_file = missing_counts.orderBy(F.desc("missing")).first()
    return (
        lines.filter(F.col("line_no") <= k + sparsest_file.missing)
        if sparsest_file
        else lines
    )


def head(lines: DataFrame, k: int | None) -> DataFrame:
    """Return the first ``k`` lines of each file, or all lines if ``k`` is None, zero or negative."""
    if k is None or k <= 0:
        return lines
    return top_per_group(
        prefilter_head_lines(lines, k), ["file_name"], ["line_no"], k
    ).drop("pos")


def run_lengths(lines: DataFrame) -> DataFrame:
    """Return one row per run of consecutive identical lines in a file, with its start line and length.

    The length is computed from the start of this run and the start of the next, so a run is
    never collected in a single task, however long it is.
    """
    text = F.col("line_text")
    is_run_start = ~text.eqNullSafe(F.col("previous"))
    scanned = scan(
        lines.select(*FILE_ORDER, text),
        "line_no",
        ["file_name"],
        {"previous": last_before(text), "remaining": sum_after(F.lit(1))},
        {
            "remaining_at_next_run": first_after(
                F.when(is_run_start, F.col("remaining"))
            )
        },
    )
    run_length = F.col("remaining") - F.coalesce("remaining_at_next_run", F.lit(-1))
    return scanned.filter(is_run_start).select(
        "file_name",
        F.col("line_no").alias("start_line_no"),
        text,
        run_length.alias("cnt"),
        sortable_count(run_length).alias("padded_cnt"),
    )
