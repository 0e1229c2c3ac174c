"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def materialize_column(value: Column) -> Column:
    """Materialize ``value`` as a column so that Spark does not recompute it for each downstream filter."""
    return F.explode(F.array(value))


def first_items(items: Column, count: int) -> Column:
    """Return the first ``count`` elements, or the whole array if it is shorter."""
    return F.slice(items, 1, count)


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.reverse(first_items(F.reverse(items), count))


def total(values: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes over the array. ``combine`` must be associative."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= offset, combine(acc[i - offset], value)
            ).otherwise(value),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def transform_runs(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, length)`` to each run of consecutive equal elements.

    ``items`` is an array column or lambda variable, and ``start`` is zero-based.
    """

    def map_runs(run_ends: Column) -> Column:
        def map_run(end: Column, run_index: Column) -> Column:
            start = F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
            return func(start, end - start)

        return F.transform(run_ends, map_run)

    boundaries = F.transform(
        items, lambda item, i: F.when(~item.eqNullSafe(F.get(items, i + 1)), i + 1)
    )
    return let(F.array_compact(boundaries), map_runs)


def item_counts(items: Column) -> Column:
    """Return element frequencies as ``struct<item, cnt>``, sorted by item. The array must not contain nulls."""

    def count_runs(sorted_arr: Column) -> Column:
        return transform_runs(
            sorted_arr,
            lambda start, size: F.struct(
                sorted_arr[start].alias("item"), size.cast("long").alias("cnt")
            ),
        )

    return let(F.sort_array(items), count_runs)
