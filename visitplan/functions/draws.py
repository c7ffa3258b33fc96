"""Deterministic random draws derived from a row's key.

``rand(seed)`` depends on partitioning and row order, so a retried task could assign a product a
different day from the one used to compute its fitness. A draw here is a hash of the seed, the
customer and the product: a 32-bit integer that represents the fraction ``draw / 2**32``. All
selection uses integer arithmetic, which avoids rounding differences between systems.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_SPAN = 2**32

# Default seeds for plain and roulette-wheel selection.
PLAIN_SEED = 75
ROULETTE_SEED = 42


def fast_draw(seed: Column) -> Column:
    """Compute the row's draw with xxhash64, Spark's cheapest good-quality hash."""
    return F.shiftrightunsigned(
        F.xxhash64(seed.cast("bigint"), "customerid", "product"), 32
    )


def replayable_draw(seed: Column) -> Column:
    """Compute the row's draw with MD5, so that any system can reproduce it.

    The draw is the first eight hex digits of the MD5 of ``seed:customerid:product``, with a null
    product treated as an empty string.
    """
    key = F.concat(
        seed.cast("string"), F.expr("concat(':', customerid, ':', nvl(product, ''))")
    )
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def fraction_to_draw(fraction: Column) -> Column:
    """Convert a number in [0, 1) to a draw, for callers that supply their own random values."""
    return F.floor(fraction * DRAW_SPAN)


def draw_to_fraction(draw: Column) -> Column:
    """Convert a draw to a number in [0, 1)."""
    return draw / DRAW_SPAN


def scale_draw(span: str, draw: str) -> Column:
    """Compute ``floor(span * draw / 2**32)`` exactly.

    The high and low bits of the span are multiplied separately, because direct multiplication
    overflows 64 bits once a customer has about 70 million products.
    """
    high = f"shiftright({span}, 31)"
    low = f"(({span}) & {2**31 - 1})"
    return F.expr(f"shiftright({draw} * {high} + shiftright({draw} * {low}, 31), 1)")
