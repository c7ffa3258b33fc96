"""Per-key operations that stay parallel under data skew.

A window or join by customer would send all rows of a large customer to one task. `split_by_skew`
estimates key frequencies first and routes rows down one of two paths, with the same results:

* *Light* keys are shuffled by key, so that windows, joins and aggregates share one exchange.
* *Heavy* keys are never shuffled to a single task. Their totals are pre-aggregated and broadcast,
  and ordered operations run on range partitions whose results are combined afterwards.

At most `MAX_HEAVY_KEYS` keys are heavy, which bounds every broadcast here. Any further large key
takes the light path, but it then holds less than 1/`MAX_HEAVY_KEYS` of the rows.

Spark sizes shuffle partitions by compressed bytes, which puts millions of narrow rows in one task,
and every aggregate, window and join that shares the exchange buffers them again. So
`Split.colocate` sizes partitions by row count: a larger table gets more tasks, not larger ones.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize

HEAVY_ROWS_SETTING = "spark.visitplan.heavyRows"
TASK_ROWS_SETTING = "spark.visitplan.taskRows"
TASK_ROWS = 750_000
MIN_HEAVY_ROWS = 50_000
MAX_HEAVY_KEYS = 4_096
_SKETCH_KEYS = 3 * MAX_HEAVY_KEYS
_SKETCH_GROUPS = 512

Transform = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def split_by_skew(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> Split:
    """Split rows into light and heavy keys. Triggers a Spark job to estimate key frequencies.

    ``like`` is a DataFrame that is cheaper to count and has the same heavy keys, such as the
    input before deduplication. The counts only determine the routing and the number of tasks,
    and never affect results.
    """
    # Filter on the unhashed id where possible, so Parquet can skip row groups without heavy keys.
    key = F.col("customerid") if keys == ("customerid",) else F.xxhash64(*keys)
    heavy_keys, total_rows = _find_heavy_keys(
        (rows if like is None else like).select(key.alias("key"))
    )
    num_tasks = _compute_num_tasks(rows.sparkSession, total_rows)
    if not heavy_keys:
        return Split(keys, rows, tasks=num_tasks)
    _log.info(
        "Routing %d heavy values of %s separately", len(heavy_keys), ", ".join(keys)
    )
    return replace(
        _split_rows(rows, keys, key.isNotNull() & key.isin(heavy_keys)), tasks=num_tasks
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or TASK_ROWS)


def _compute_num_tasks(spark: SparkSession, rows: int) -> int | None:
    """Return the task count rounded up to a multiple of the cores, or None if one task suffices."""
    min_tasks = math.ceil(rows / _get_rows_per_task(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / num_cores) * num_cores if min_tasks > 1 else None


def _find_heavy_keys(keys_df: DataFrame) -> tuple[list[int], int]:
    """Return the heavy keys and the total row count across all keys.

    A key is heavy if its row count exceeds `HEAVY_ROWS_SETTING`. If that is unset, it must exceed
    both `MIN_HEAVY_ROWS` and the smaller of the average shuffle partition and `TASK_ROWS`.
    """
    [(top_keys, total_rows)] = _estimate_frequent_keys(keys_df).collect() or [([], 0)]
    conf = keys_df.sparkSession.conf
    avg_partition_rows = total_rows / int(conf.get("spark.sql.shuffle.partitions"))
    target_rows = min(avg_partition_rows, _get_rows_per_task(keys_df.sparkSession))
    threshold = int(
        conf.get(HEAVY_ROWS_SETTING, None) or max(MIN_HEAVY_ROWS, target_rows)
    )
    return sorted(key for key, count in top_keys if count > threshold), total_rows


def _estimate_frequent_keys(keys_df: DataFrame) -> DataFrame:
    """Return the top keys with estimated counts and the total row count; no rows for empty input.

    Each task builds a frequent-items sketch. Only the sketches are shuffled, and they are merged
    in two levels, so that no task has to read one from every other task.
    """
    grouped = keys_df.dropna().groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
    sketch = F.expr(f"approx_top_k_accumulate(key, {_SKETCH_KEYS}) AS sketch")
    merge_sql = f"approx_top_k_combine(sketch, {_SKETCH_KEYS})"
    # In a global aggregate, an empty task would emit an empty merge, which Spark cannot serialise.
    single_group = grouped.agg(sketch, F.count("*").alias("rows")).groupBy(
        F.expr("rows > 0 AS any")
    )
    top_keys = F.expr(f"approx_top_k_estimate({merge_sql}, {MAX_HEAVY_KEYS})")
    return single_group.agg(top_keys, F.sum("rows")).drop("any")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping, for use in ``agg`` and ``select``."""
    return [column.alias(name) for name, column in columns.items()]


@dataclass(frozen=True, eq=False)
class Split:
    """A DataFrame split into light-key and heavy-key rows; ``heavy`` is None if no key is heavy.

    Keys must not be null. Some methods also group by ``within`` columns, which must be non-null
    and have bounded cardinality, as day masks and dates do.

    ``tasks`` is the target number of partitions, or None to let Spark decide. ``dealt`` is true
    once `colocate` has repartitioned the light rows to that number.
    """

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    is_heavy: Column | None = None
    tasks: int | None = None
    dealt: bool = False

    def union(self) -> DataFrame:
        """Union the light and heavy rows into one DataFrame."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)

    def route(self, other_df: DataFrame) -> Split:
        """Split another DataFrame with the same key columns by the same heavy keys.

        If ``dealt`` is set, match this split's partitioning, since a join could otherwise shuffle
        the rows back into larger partitions.
        """
        other_split = replace(
            _split_rows(other_df, self.keys, self.is_heavy), tasks=self.tasks
        )
        return other_split.colocate() if self.dealt else other_split

    def colocate(self) -> Split:
        """Repartition the light rows by key once, so that later per-key steps need no shuffle."""
        if self.tasks is None:
            return replace(self, light=self.light.repartition(*self.keys))
        return replace(
            self, light=self.light.repartition(self.tasks, *self.keys), dealt=True
        )

    def map(self, transform: Transform) -> Split:
        """Apply a transform to both the light and the heavy rows.

        It must not combine rows across keys, nor window or join by key before aggregation has
        reduced the data.
        """
        return self._each(transform, transform)

    def distinct(self) -> Split:
        """Drop duplicate rows, leaving the light rows partitioned by key."""
        return self.colocate().map(lambda rows: rows.distinct())

    def join(self, other: Split | DataFrame, how: str = "inner") -> Split:
        """Join a DataFrame that has at most one row per key, or a split derived from this one."""
        if isinstance(other, DataFrame):
            other = self.route(other)
        return self._each(
            lambda rows: rows.join(other.light, list(self.keys), how),
            lambda rows: rows.join(F.broadcast(other.heavy), list(self.keys), how),
        )

    def look_up(self, lookup: Split) -> Split:
        """`join` a lookup derived from this split, with one small row per key.

        If ``dealt`` is set, use a shuffle hash join to avoid a sort. Its hash table cannot spill,
        but sizing partitions by row count bounds the number of keys per task.
        """
        if self.dealt:
            lookup = replace(lookup, light=lookup.light.hint("shuffle_hash"))
        return self.join(lookup)

    def with_totals(
        self, totals: Mapping[str, Column], within: Sequence[str] = ()
    ) -> Split:
        """Add aggregates, grouped by the key and the ``within`` columns, to every row."""
        group_cols = [*self.keys, *within]
        window = Window.partitionBy(*group_cols)

        def aggregate_with_window(rows: DataFrame) -> DataFrame:
            return rows.withColumns(
                {name: total.over(window) for name, total in totals.items()}
            )

        def aggregate_with_broadcast(rows: DataFrame) -> DataFrame:
            return rows.join(
                F.broadcast(rows.groupBy(*group_cols).agg(*alias_columns(totals))),
                group_cols,
            )

        return self._each(aggregate_with_window, aggregate_with_broadcast)

    def with_rank(self, order: Sequence[str], within: Sequence[str] = ()) -> Split:
        """Add ``rank``, the zero-based row number per key and ``within`` columns."""
        group_cols = [*self.keys, *within]

        def rank_with_window(rows: DataFrame) -> DataFrame:
            row_number = F.row_number().over(
                Window.partitionBy(*group_cols).orderBy(*order)
            )
            return rows.withColumn("rank", (row_number - 1).cast("bigint"))

        return self._each(
            rank_with_window,
            lambda rows: rank_with_range_partitioning(rows, order, group_cols),
        )

    def with_neighbour(self, name: str, value: str, offset: int) -> Split:
        """Add ``value`` from the row ``offset`` ranks ahead, or null. Requires `with_rank`."""

        def lead_with_window(rows: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy("rank")
            return rows.withColumn(name, F.lead(value, offset).over(window))

        def lead_with_self_join(rows: DataFrame) -> DataFrame:
            shifted_df = rows.selectExpr(
                *self.keys, f"rank - {offset} AS rank", f"{value} AS {name}"
            )
            return rows.join(shifted_df, [*self.keys, "rank"], "left")

        return self._each(lead_with_window, lead_with_self_join)

    def with_running_max(self, name: str, value: str, order: Sequence[str]) -> Split:
        """Add the running maximum of ``value`` per key, up to and including the current row."""

        def running_max(*group_cols: str) -> Column:
            window = Window.partitionBy(*group_cols).orderBy(*order)
            return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

        def add_max_by_range(rows: DataFrame) -> DataFrame:
            group_cols = [*self.keys, "_range"]
            sorted_df = _range_partition_and_sort(rows, [*self.keys, *order])
            range_max_df = sorted_df.groupBy(*group_cols).agg(
                F.max(value).alias("_top")
            )
            prior_max_df = range_max_df.withColumn(
                "_top", F.max("_top").over(_preceding_ranges_window(self.keys))
            )
            joined_df = sorted_df.withColumn(name, running_max(*group_cols)).join(
                F.broadcast(prior_max_df), group_cols
            )
            return joined_df.select(*rows.columns, F.greatest(name, "_top").alias(name))

        return self._each(
            lambda rows: rows.withColumn(name, running_max(*self.keys)),
            add_max_by_range,
        )

    def _each(self, light_transform: Transform, heavy_transform: Transform) -> Split:
        heavy_df = None if self.heavy is None else heavy_transform(self.heavy)
        return replace(self, light=light_transform(self.light), heavy=heavy_df)


def rank_with_range_partitioning(
    rows: DataFrame, order: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the zero-based row number, globally or within a few large groups.

    Range partitions are numbered in parallel, then offset by the row counts of preceding ranges.
    """
    sorted_df = _range_partition_and_sort(rows, [*group_cols, *order])
    range_stats_df = sorted_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    preceding_rows = F.coalesce(
        F.sum("_rows").over(_preceding_ranges_window(group_cols)), F.lit(0)
    )
    offsets_df = range_stats_df.select(
        *group_cols, "_range", (preceding_rows - F.col("_first")).alias("_shift")
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), [*group_cols, "_range"])
    return joined_df.select(*rows.columns, F.expr("_row + _shift AS rank"))


def _split_rows(
    rows: DataFrame, keys: tuple[str, ...], is_heavy: Column | None
) -> Split:
    if is_heavy is None:
        return Split(keys, rows)
    return Split(keys, rows.filter(~is_heavy), rows.filter(is_heavy), is_heavy)


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally, adding the partition id ``_range`` and a ``_row`` id that increases within it.

    Sorted data has no more (group, range) combinations than groups plus ranges. Ties are broken by
    source partition id, so that many duplicates do not all land in one range.
    The result is materialised because recomputing it could choose different range boundaries.
    """
    partitioned_df = rows.withColumn(
        "_range", F.spark_partition_id()
    ).repartitionByRange(*order, "_range")
    sorted_df = partitioned_df.sortWithinPartitions(*order)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _preceding_ranges_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
