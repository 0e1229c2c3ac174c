"""Scalable forward and backward prefix scans over ordered rows that are too many for one task.

A window partitioned by file or by user puts a whole file or user into one task. This module buckets
rows into cells (contiguous position ranges) and runs the window within each cell. The contribution
of other cells comes from the same scan over one summary row per cell, applied recursively until a
single cell remains. Window partition size is therefore bounded by the cell size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.arrays import first_items
from millrace.plans.checkpoints import checkpoint_with_metrics
from millrace.plans.iteration import estimate_partition_count
from millrace.plans.skew import HotKeys

# A cell spans 2**ROW_CELL_BITS row positions, or 2**SUMMARY_CELL_BITS cells of the level below.
ROW_CELL_BITS = 12
SUMMARY_CELL_BITS = 16
# Target rows per task when the row count is known, since a task sorts all its cells at once.
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Fold:
    """A running aggregation of ``value`` over all preceding or all following rows."""

    value: Column
    looks_ahead: bool
    # (value, window ordered in scan direction) -> the partial result within the row's cell
    in_cell: Callable[[Column, WindowSpec], Column]
    # (value, position) -> the aggregate of a whole cell
    summarise: Callable[[Column, Column], Column]
    # (result within the cell, result carried over from other cells) -> the combined result
    extend: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(_preceding_frame(window))


def sum_before(value: Column) -> Fold:
    """Return a fold that sums ``value`` over all preceding rows, giving 0 for the first row."""
    return Fold(
        value,
        looks_ahead=False,
        in_cell=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_frame(window)), F.lit(0)
        ),
        summarise=lambda column, position: F.sum(column),
        extend=lambda cell_sum, carry: cell_sum + F.coalesce(carry, F.lit(0)),
    )


def sum_after(value: Column) -> Fold:
    """Return a fold that sums ``value`` over all following rows, giving 0 for the last row."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> Fold:
    """Return a fold that takes the maximum ``value`` over all preceding rows."""
    return Fold(
        value,
        looks_ahead=False,
        in_cell=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summarise=lambda column, position: F.max(column),
        extend=F.greatest,
    )


def last_before(value: Column) -> Fold:
    """Return a fold that takes the last non-null ``value`` before the current row."""
    return Fold(
        value,
        looks_ahead=False,
        in_cell=_last_non_null,
        summarise=lambda column, position: F.max_by(
            column, F.when(column.isNotNull(), position)
        ),
        extend=F.coalesce,
    )


def first_after(value: Column) -> Fold:
    """Return a fold that takes the first non-null ``value`` after the current row."""
    return Fold(
        value,
        looks_ahead=True,
        in_cell=_last_non_null,
        summarise=lambda column, position: F.min_by(
            column, F.when(column.isNotNull(), position)
        ),
        extend=F.coalesce,
    )


def items_after(items: Column, count: int) -> Fold:
    """Return a fold that collects the first ``count`` array items from following rows. Arrays must be non-empty."""

    def concat_and_truncate(*arrays: Column) -> Column:
        return first_items(
            F.concat(*[F.coalesce(array, F.array()) for array in arrays]), count
        )

    def summarise(array: Column, position: Column) -> Column:
        sorted_arrays = F.sort_array(
            F.collect_list(F.struct(position, array.alias("items")))
        )
        return concat_and_truncate(
            F.flatten(first_items(sorted_arrays, count)["items"])
        )

    offsets = range(1, max(count, 1) + 1)
    return Fold(
        first_items(items, count),
        looks_ahead=True,
        in_cell=lambda array, window: concat_and_truncate(
            *[F.lag(array, offset).over(window) for offset in offsets]
        ),
        summarise=summarise,
        extend=concat_and_truncate,
    )


def position_span(rows: DataFrame, position: str) -> tuple[int, int]:
    """Return the minimum and maximum position."""
    min_position, max_position = rows.agg(F.min(position), F.max(position)).first()
    return min_position or 0, max_position or 0


def checkpoint_with_span(
    rows: DataFrame, position: str
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the checkpointed rows and their position range. Avoids recomputing a small but expensive input."""
    rows, metrics = checkpoint_with_metrics(
        rows, lowest=F.min(position), highest=F.max(position)
    )
    return rows, (metrics["lowest"] or 0, metrics["highest"] or 0)


def scan(
    rows: DataFrame,
    position: str,
    groups: Sequence[str],
    *passes: Mapping[str, Fold],
    span: tuple[int, int] | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add one column per fold, computed in ``position`` order within each group.

    ``position`` must be a non-null integer column that is unique within its group; gaps are allowed.
    A pass may use the columns of earlier passes, and all passes share one shuffle of the rows.
    ``span`` is any range that covers all positions; pass it if it is cheaply available.
    ``row_count`` scales the task count with the input, regardless of the session's shuffle partitions.
    """
    span = span or position_span(rows, position)
    if not groups:
        return _scan_level(rows, position, [], passes, span, row_count, ROW_CELL_BITS)
    # Wrap the group keys in a struct to make joins on them null-safe.
    keyed_df = rows.withColumn("_group", F.struct(*groups))
    return _scan_level(
        keyed_df, position, ["_group"], passes, span, row_count, ROW_CELL_BITS
    ).drop("_group")


def scan_short_groups(
    rows: DataFrame, position: str, groups: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    """Run one ``scan`` pass when most groups fit in a cell. Those groups use a plain window and one shuffle."""
    hot_keys = HotKeys.find(rows, groups, 1 << ROW_CELL_BITS)
    scanned_df = _fold_in_cells(hot_keys.without_hot(rows), position, groups, folds)
    if not hot_keys:
        return scanned_df
    hot_df, span = checkpoint_with_span(
        hot_keys.only_hot(rows).drop("_slices"), position
    )
    return scanned_df.unionByName(scan(hot_df, position, groups, folds, span=span))


def _fold_in_cells(
    rows: DataFrame, position: str, cell_keys: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    def apply_fold(fold: Fold) -> Column:
        sort_order = F.desc(position) if fold.looks_ahead else F.asc(position)
        return fold.in_cell(
            fold.value, Window.partitionBy(*cell_keys).orderBy(sort_order)
        )

    return rows.withColumns({name: apply_fold(fold) for name, fold in folds.items()})


def _repartition_for_reuse(
    rows: DataFrame, cell_keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by cell so that all consumers in a plan reuse the same shuffle.

    Spark reuses only identical exchanges, and column pruning would make each consumer's different.
    Passing the columns through a generator blocks column pruning and predicate pushdown.
    """
    partition_args = (
        [estimate_partition_count(rows.sparkSession, row_count, _ROWS_PER_TASK)]
        if row_count > _ROWS_PER_TASK
        else []
    )
    return rows.repartition(*partition_args, *cell_keys).select(
        *cell_keys, F.inline(F.array(F.struct(*rows.drop(*cell_keys).columns)))
    )


def _scan_level(
    rows: DataFrame,
    position: str,
    groups: Sequence[str],
    passes: Sequence[Mapping[str, Fold]],
    span: tuple[int, int],
    row_count: int,
    cell_bits: int,
) -> DataFrame:
    first_cell, last_cell = (bound >> cell_bits for bound in span)
    # A non-nullable cell ID stops Spark from adding a null filter to only one consumer of the shuffle.
    cell_id = F.coalesce(
        F.shiftright(F.col(position).cast("long"), cell_bits) - first_cell, F.lit(0)
    )
    rows = rows.withColumn("_cell", cell_id)
    cell_keys = ["_cell", *groups]
    cell_span = (0, last_cell - first_cell)
    if first_cell != last_cell:
        rows = _repartition_for_reuse(rows, cell_keys, row_count)
    max_cells = row_count if groups else min(row_count, last_cell - first_cell + 1)
    for folds in passes:
        summary_df = rows.groupBy(F.col("_cell").alias("_number"), *groups).agg(
            *[
                fold.summarise(fold.value, F.col(position)).alias(name)
                for name, fold in folds.items()
            ]
        )
        rows = _fold_in_cells(rows, position, cell_keys, folds)
        if first_cell == last_cell:
            continue
        summary_folds = {
            name: replace(fold, value=F.col(name)) for name, fold in folds.items()
        }
        scanned_df = _scan_level(
            summary_df,
            "_number",
            groups,
            [summary_folds],
            cell_span,
            max_cells,
            SUMMARY_CELL_BITS,
        )
        carry_df = scanned_df.select(
            F.col("_number").alias("_cell"), *groups, F.struct(*folds).alias("_beyond")
        )
        combined_columns = {
            name: fold.extend(F.col(name), F.col("_beyond")[name])
            for name, fold in folds.items()
        }
        rows = (
            rows.join(carry_df.hint("merge"), cell_keys)
            .withColumns(combined_columns)
            .drop("_beyond")
        )
    return rows.drop("_cell")
