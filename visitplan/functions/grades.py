"""Grade a schedule by how far its score exceeds a baseline score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grading scale: the top grade if no worse than the baseline, then bands of
# (exclusive upper bound on the gap, grade), otherwise the bottom grade.
TOP_GRADE = 100
GRADE_BANDS = ((5, 95), (10, 90), (20, 85), (30, 80), (40, 70))
BOTTOM_GRADE = 60


def grade(numerator: str, denominator: str) -> Column:
    """Grade a gap given as an exact fraction, to avoid rounding errors at band boundaries.

    Returns null if the fraction is undefined.
    """
    band_cases = " ".join(
        f"WHEN {numerator} < {limit} * {denominator} THEN {band_grade}"
        for limit, band_grade in GRADE_BANDS
    )
    return F.expr(f"""
        CASE
            WHEN {numerator} IS NULL OR nvl({denominator}, 0) = 0 THEN NULL
            WHEN {numerator} <= 0 THEN {TOP_GRADE}
            {band_cases}
            ELSE {BOTTOM_GRADE}
        END""")
