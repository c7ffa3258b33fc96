"""Test source mixing against hand-computed targets and sampling-rate optimality conditions."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import collect_multiset, table
from visitplan.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def generate_sizes(total, seed):
    rng, sizes = random.Random(seed), []
    while total:
        sizes.append(min(total, int(rng.lognormvariate(3, 1))))
        total -= sizes[-1]
    return sizes


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(
        spark, "source string", [("b",), (None,), ("é",), ("B",), ("a",), ("b",)]
    )
    assert dict(assign_cyclic_weights(docs).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_tilted_rates_and_rounded_copies_approximate_capped_targets(spark, either_plan):
    totals = {"a": 14_000, "b": 2_000, "c": 500, None: 3_500}
    # Of 20,000 words, c is capped at 1,500, pushing b to its 6,000 cap. The rest is split evenly.
    targets = {"a": 6_250, "b": 6_000, "c": 1_500, None: 6_250}
    doc_sizes = [
        (source, size)
        for source, total in totals.items()
        for size in generate_sizes(total, 1)
    ]
    docs = table(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(doc_sizes)],
    )
    by_source = defaultdict(list)
    for row in plan_mix(docs, assign_cyclic_weights(docs), F.col("size")).collect():
        by_source[row.source].append(row)

    assert sum(map(len, by_source.values())) == len(doc_sizes)
    for source, rows in by_source.items():
        assert {(row.source_size, row.target) for row in rows} == {
            (totals[source], targets[source])
        }
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[source], rel=1e-4
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            targets[source], rel=0.02
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        tilt = max(math.log(row.rate) / row.size for row in rows if row.size)
        expected_rates = [math.exp(min(tilt * row.size, math.log(3))) for row in rows]
        assert [row.rate for row in rows] == pytest.approx(expected_rates)


def test_mixing_resamples_rows_deterministically(spark):
    rows = [(n, "w w", "large") for n in range(9)] + [(None, "w\tw", None)] * 2
    rows += [(20, "w w", "unwanted"), (21, None, "large")]
    weights = table(
        spark, WEIGHT_SCHEMA, [("large", 1.0), (None, 1.0), ("absent", 5.0)]
    )
    row_counts = collect_multiset(
        mix_documents(table(spark, DOCUMENT_SCHEMA, rows), weights)
    )
    assert row_counts[None, "w\tw", None] == 6 and row_counts[21, None, "large"] == 1
    assert sorted(row_counts[row] for row in rows[:9]) == [0] * 3 + [1] * 6
    assert row_counts.total() == 13
    assert (
        collect_multiset(
            mix_documents(
                table(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(3), weights
            )
        )
        == row_counts
    )
