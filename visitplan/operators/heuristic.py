"""The single-pass random heuristic that assigns a day to every product.

A product that is valid on all of its customer's active days uses roulette-wheel selection, which
favours scarce days. Any other product uses a plain draw among its own valid days. Both are
weighted sampling with different weights: a random draw is compared with the cumulative weights.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, split_by_skew
from visitplan.functions import draws
from visitplan.functions.days import DAY_IDS, format_day_mask, pick_weighted_day
from visitplan.functions.weights import PLAIN_WEIGHTS, SCARCITY_WEIGHTS, UNIFORM_WEIGHTS
from visitplan.operators.eligibility import PAIR_KEY
from visitplan.operators.fitness import finalise_schedule
from visitplan.operators.profile import with_day_counts


class RouletteCondition(Enum):
    """SQL predicates that determine which rows use roulette-wheel selection."""

    NONE = "false"
    FULLY_FLEXIBLE = "bit_count(days) > 1 AND bit_count(days) = active_days"
    ALL = "bit_count(days) > 1"


@dataclass(frozen=True)
class HeuristicConfig:
    """Settings for one run. ``uniform`` gives all valid days equal probability in a plain draw."""

    plain_seed: int = draws.PLAIN_SEED
    roulette_seed: int = draws.ROULETTE_SEED
    draw: Callable[[Column], Column] = draws.fast_draw
    roulette: RouletteCondition = RouletteCondition.FULLY_FLEXIBLE
    uniform: bool = False

    @property
    def stakes(self) -> Sequence[str]:
        """SQL expressions for a row's six day weights under the selection rule that applies to it."""
        plain_weights = UNIFORM_WEIGHTS if self.uniform else PLAIN_WEIGHTS
        if self.roulette is RouletteCondition.NONE:
            return plain_weights
        return [
            f"if({self.roulette.value}, {a}, {b})"
            for a, b in zip(SCARCITY_WEIGHTS, plain_weights)
        ]

    def pick(self, rows: DataFrame, seed_offset: str = "0") -> DataFrame:
        """Add ``day_id`` to the output of `with_day_counts`. Only the applicable draw is computed."""
        seed = f"if({self.roulette.value}, {self.roulette_seed}L, {self.plain_seed}L)"
        return _sample_weighted_day(
            rows, self.stakes, self.draw(F.expr(f"{seed} + {seed_offset}"))
        )


STANDARD_HEURISTIC = HeuristicConfig()
REPLAYABLE_HEURISTIC = HeuristicConfig(draw=draws.replayable_draw)


def build_schedule(
    rows: DataFrame, heuristic: HeuristicConfig = STANDARD_HEURISTIC
) -> DataFrame:
    """Schedule `filter_schedulable_rows` output as ``customerid``, ``product``, ``day``, ``fitness``."""
    return finalise_schedule(assign_days(split_by_skew(rows, "customerid"), heuristic))


def assign_days(rows: Split, heuristic: HeuristicConfig = STANDARD_HEURISTIC) -> Split:
    """Assign a ``day_id`` to every row."""
    profiled = (
        rows if heuristic.roulette is RouletteCondition.NONE else with_day_counts(rows)
    )
    return profiled.map(lambda df: heuristic.pick(df).select(*PAIR_KEY, "day_id"))


def random_pick(rows: DataFrame, draw: Column, uniform: bool = False) -> DataFrame:
    """Add a ``day_id`` sampled from each row's valid days using a plain draw."""
    return _sample_weighted_day(
        rows, UNIFORM_WEIGHTS if uniform else PLAIN_WEIGHTS, draw
    )


def roulette_pick(profiled: DataFrame, draw: Column) -> DataFrame:
    """Add a ``day_id`` to the output of `with_day_counts` using roulette-wheel selection."""
    return _sample_weighted_day(profiled, SCARCITY_WEIGHTS, draw)


def _sample_weighted_day(
    rows: DataFrame, weights: Sequence[str], draw: Column
) -> DataFrame:
    weight_columns = [f"_stake_{day}" for day in DAY_IDS]
    weighted = rows.withColumns(
        {"_draw": draw, **dict(zip(weight_columns, map(F.expr, weights)))}
    )
    scaled = weighted.withColumn(
        "_point", draws.scale_draw(" + ".join(weight_columns), "_draw")
    )
    return scaled.select(
        *rows.columns, pick_weighted_day("_point", weight_columns).alias("day_id")
    )


def selection_trace(
    rows: DataFrame, heuristic: HeuristicConfig = STANDARD_HEURISTIC
) -> DataFrame:
    """Trace every assignment: the rule that applied, both random draws and the days selected."""
    plain_draw = heuristic.draw(F.lit(heuristic.plain_seed))
    roulette_draw = heuristic.draw(F.lit(heuristic.roulette_seed))
    profiled = with_day_counts(split_by_skew(rows, "customerid")).union()
    with_plain_day = random_pick(
        profiled, plain_draw, heuristic.uniform
    ).withColumnRenamed("day_id", "plain_day")
    uses_roulette = heuristic.roulette.value
    return roulette_pick(with_plain_day, roulette_draw).select(
        *PAIR_KEY,
        format_day_mask("days").alias("valid_days"),
        F.expr(
            f"if({uses_roulette}, 'roulette', if(bit_count(days) = 1, 'single', 'plain')) AS branch"
        ),
        draws.draw_to_fraction(plain_draw).alias("plain_draw"),
        draws.draw_to_fraction(roulette_draw).alias("dice"),
        "plain_day",
        F.expr(f"if({uses_roulette}, day_id, plain_day) AS day_id"),
    )
