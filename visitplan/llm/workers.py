"""Helpers for running Python functions on text batches on executors, with bounded memory."""

import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitplan.llm.columns import text_or_empty

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

CHUNK_BYTES = 1 << 20

T = TypeVar("T")


def python_text(name: str = "text") -> Column:
    """Sanitise a text column for Python: nulls become empty and invalid UTF-8 is replaced."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into one or more chunks of about `CHUNK_BYTES`."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // CHUNK_BYTES)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], Mapping[str, Any]],
    fields: Mapping[str, pa.DataType],
    text_col: str = "text",
) -> dict[str, Column]:
    """Apply ``func`` to text chunks in an Arrow UDF and return its columns, one value per text."""
    schema = pa.schema(fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = (
            pa.RecordBatch.from_pydict(func(chunk), schema)
            for chunk in chunk_texts(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result = F.arrow_udf(process_batch, from_arrow_schema(schema))(
        python_text(text_col)
    )
    return {name: result[name] for name in fields}


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Broadcast plain-data ``args``; return a getter that calls ``factory`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
