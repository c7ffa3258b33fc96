"""Column expressions shared by the document operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def row_hash() -> Column:
    """Hash the packed row for use as a deterministic tiebreaker."""
    return F.xxhash64(F.col("row").cast("string"))


def unpack_row(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and append the result columns, replacing any of the same name."""
    passthrough = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough),
        *(column.alias(name) for name, column in result_columns.items()),
    )


def explode_range(first: int, last: Column) -> Column:
    """Emit one row per integer from ``first`` to ``last`` inclusive, or none if ``last < first``."""
    return F.explode(F.when(last >= first, F.sequence(F.lit(first), last)))
