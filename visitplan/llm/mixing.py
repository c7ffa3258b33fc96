"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Subject to each source's target word count and a cap on copies per document, the sampling rates
that minimise relative entropy to the original corpus are

    rate = min(max_copies, exp(tilt * size))

with one ``tilt`` per source: the Lagrange multiplier of its constraint. The convex dual has a
diagonal Hessian, so one aggregation computes a Newton step for all sources. The solver runs on
*cells* (document counts by source and size) and never collects a source table to the driver.

Tilting affects long documents most, whether their source is upsampled or downsampled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.cluster.skew import (
    alias_columns,
    rank_with_range_partitioning,
    split_by_skew,
)
from visitplan.llm.columns import pack_row, row_hash, unpack_row, word_count
from visitplan.llm.joins import SideTable

TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100
_ROUNDING_STARTS = 32


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    cycle_index = (F.col("rank") % len(cycle)).cast("int")
    ranked = rank_with_range_partitioning(sources, ["unnamed", "source"])
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    A budget of ``share`` times the total size is allocated to sources by ``weight``. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    ``size`` defaults to the word count. ``copies`` is the sampling rate rounded up or down; the
    rounding error per source is at most about the size of its largest document.

    Null is treated as a regular source. Sources without a positive weight get no copies.
    Documents with zero or null size do not count towards the target and get one copy. Duplicate
    rows are treated as separate documents. Results are deterministic regardless of partitioning.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    cell = F.struct(_source_join_key(), size.alias("size")).alias("cell")
    doc_cells = materialize(docs.select(cell))
    cells = SideTable(doc_cells.groupBy("cell").count().select("cell.*", "count")).rows
    sources = _solve_tilts(
        cells, _compute_source_targets(cells, weights, share, max_copies), max_copies
    )
    quotas = SideTable(_round_cells(sources.attach(cells, "origin"), max_copies, seed))

    rows = docs.select(pack_row(), cell).withColumn(
        "draw", F.xxhash64(row_hash(), F.lit(seed))
    )
    ranked = split_by_skew(rows, "cell", like=doc_cells).with_rank(["draw"]).union()
    output_columns = {
        "size": F.col("cell.size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "rate": F.col("rate"),
        "copies": (
            F.floor("rate") + (F.col("rank") < F.col("extras")).cast("int")
        ).cast("int"),
    }
    return unpack_row(quotas.attach(ranked, "cell", like=doc_cells), output_columns)


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row unchanged, repeated as many times as `plan_mix` assigns with ``options``."""
    size = options.pop("size", word_count())
    rows = docs.select(pack_row().alias("document"), "source", size.alias("size"))
    mix_plan = plan_mix(rows, weights, F.col("size"), **options)
    return mix_plan.select(F.inline(F.array_repeat("document", F.col("copies"))))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _compute_source_targets(
    cells: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute target sizes by water-filling, redistributing capped sources' excess by weight."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    sizes = cells.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = SideTable(
        sizes.join(source_weights, "origin", "left").withColumn("weight", weight)
    ).rows
    cap = max_copies * F.col("source_size")

    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = size_per_weight * F.col("weight") >= cap
        remaining, uncapped_weight, n_capped = sources.agg(
            share * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(size_per_weight * F.col("weight"), cap)
            )
        size_per_weight = max(size_per_weight, remaining / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("weight") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> SideTable:
    """Solve the dual for each source's tilt using Newton's method with a bisection fallback.

    Sums use decimals so that results do not depend on task completion order.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    sampled_size = F.col("taken")
    rate = _sampling_rate(max_copies)
    expected_size = rate * F.col("size") * F.col("count")
    curvature = F.when(rate < max_copies, expected_size * F.col("size"))
    moments = {"taken": _exact_sum(expected_size), "curvature": _exact_sum(curvature)}
    min_tilt = -50.0
    max_tilt = math.log(max_copies) + 1
    initial_tilt = F.when(
        target >= max_copies * F.col("source_size"), max_tilt
    ).otherwise(-1e-12)

    converged = F.abs(sampled_size - target) <= F.greatest(
        TOLERANCE * target, F.lit(TOLERANCE)
    )
    low = F.when(sampled_size < target, tilt).otherwise(F.col("low"))
    high = F.when(sampled_size > target, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(sampled_size - target, F.col("curvature"))
    safeguarded = F.when((low < newton) & (newton < high), newton).otherwise(
        (low + high) / 2
    )
    next_tilt = F.when(converged, tilt).otherwise(safeguarded)
    update = {"tilt": next_tilt, "low": low, "high": high, "solved": converged}

    bracket = {"tilt": initial_tilt, "low": F.lit(min_tilt), "high": F.lit(max_tilt)}
    state = SideTable(targets.withColumns(bracket))
    for _ in range(_MAX_NEWTON_STEPS):
        by_source = state.attach(cells, "origin").groupBy(*targets.columns, *bracket)
        state = SideTable(
            by_source.agg(*alias_columns(moments)).withColumns(update).drop(*moments)
        )
        if state.rows.filter(~F.col("solved")).isEmpty():
            return state
    raise ArithmeticError(f"The tilts did not converge in {_MAX_NEWTON_STEPS} steps.")


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(38, 9)")).cast("double")


def _round_cells(cells: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Compute ``extras``, the number of documents per cell whose sampling rate is rounded up.

    Uses systematic sampling in size order within each source, so rounding errors cancel between
    similarly sized documents. Tries several evenly spaced offsets and picks the one that gets
    closest to the target. Each window holds one row per distinct size, not one per document.
    """
    by_source = Window.partitionBy("origin")
    cell_rates = cells.withColumn("rate", _sampling_rate(max_copies))
    fraction = F.col("rate") % 1 * F.col("count")
    cumulative = cell_rates.withColumn(
        "through", F.sum(fraction).over(by_source.orderBy("size"))
    )
    spans = cumulative.withColumn(
        "before", F.lag("through", 1, 0.0).over(by_source.orderBy("size"))
    )
    phase = F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)

    def extra_copies(start: Column) -> Column:
        offset = (start + phase) / _ROUNDING_STARTS
        return F.floor(F.col("through") + offset) - F.floor(F.col("before") + offset)

    def rounding_error(start: Column) -> Column:
        sampled_size = F.col("size") * (
            F.floor("rate") * F.col("count") + extra_copies(start)
        )
        return F.abs(F.sum(sampled_size).over(by_source) - F.col("target"))

    errors = F.array(
        *(rounding_error(F.lit(start)) for start in range(_ROUNDING_STARTS))
    )
    best_start = F.array_position("misses", F.array_min("misses")) - 1
    return spans.withColumn("misses", errors).select(
        F.struct("origin", "size").alias("cell"),
        "source_size",
        "target",
        "rate",
        extra_copies(best_start).alias("extras"),
    )
