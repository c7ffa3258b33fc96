"""Test operator contracts for nulls, duplicate rows, column name collisions and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
)
from tests.support import collect_multiset, table
from visitplan.llm.decontamination import flag_contamination
from visitplan.llm.extraction import extract_main_text, train_extractor
from visitplan.llm.mixing import assign_cyclic_weights, plan_mix
from visitplan.llm.near_duplicates import jaccard_join
from visitplan.llm.quality import score_quality
from visitplan.llm.secret_scan import find_secrets
from visitplan.llm.sharding import assign_shards
from visitplan.llm.surrogates import pseudonymise_personal_data
from visitplan.llm.tokens import count_tokens
from visitplan.llm.toxicity import Lexicon, score_toxicity

# The password and IP address are synthetic.
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(60_000, 1),
    "password=not-a-real-one from 192.0.2.1",
]
ROWS = [(n, text, "web") for n, text in enumerate(TEXTS)] + [
    (None, None, None),
    (1, "x", "é"),
] * 2
INTERNAL_COLUMN_NAMES = (
    "row key rank tie cell draw count at seed words kind node _range a.b".split()
)

# Maps each name to (operator, an output column, whether its tasks run without Python workers).
OPERATORS = {
    "tokens": (count_tokens, "n_tokens", False),
    "leaks": (
        lambda df, _: flag_contamination(df, make_benchmark_df(df)),
        "contaminated",
        True,
    ),
    "shards": (lambda df, _: assign_shards(df), "slot", True),
    "surrogates": (
        lambda df, _: pseudonymise_personal_data(df, "k"),
        "entity_kinds",
        True,
    ),
    "mix": (lambda df, _: plan_mix(df, assign_cyclic_weights(df)), "size", True),
    "quality": (lambda df, _: score_quality(df, np.zeros(4)), "n_words", False),
    "toxicity": (lambda df, _: score_toxicity(df, Lexicon()), "score", False),
    "pages": (lambda df, _: extract_main_text(df, train_extractor(df)), "text", False),
}


def make_benchmark_df(docs):
    return table(
        docs.sparkSession,
        "item_id bigint, text string",
        [(1, generate_text(20, 1)), (2, None)],
    )


def make_docs_with_internal_columns(spark, rows):
    docs = table(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "doc_id AS page_id", "text AS html"
    )
    return docs.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_populates_result_for_every_row_and_preserves_other_columns(
    spark, tokenizer_path, name, rows
):
    operator, result_column, is_native = OPERATORS[name]
    docs = make_docs_with_internal_columns(spark, rows).withColumn(
        result_column, F.lit("stale")
    )
    result_df = operator(docs, tokenizer_path)
    passthrough_columns = [
        f"`{column}`"
        for column in docs.columns
        if column not in ("text", result_column)
    ]
    result_rows = result_df.select(result_column, *passthrough_columns).collect()
    assert sorted(repr(row[1:]) for row in result_rows) == sorted(
        map(repr, collect_multiset(docs[passthrough_columns]).elements())
    )
    assert all(row[0] not in (None, "stale") for row in result_rows)
    assert not (is_native and "Python" in get_physical_plan(result_df))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_jaccard_join_and_secret_scan_ignore_extra_columns(spark, rows):
    docs = make_docs_with_internal_columns(spark, rows)
    assert collect_multiset(
        jaccard_join(docs).documents.select("doc_id")
    ) == collect_multiset(docs.select("doc_id"))
    assert [row.kind for row in find_secrets(docs).collect()] == ["assign"] * bool(rows)
