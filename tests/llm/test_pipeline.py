"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, words
from tests.support import make_arrow_table, collect_multiset
from visitplan.cluster.scratch import materialize
from visitplan.llm import queries
from visitplan.llm.tables import load

BENCHMARK_TEXT = generate_text(30, "item")
CLEAN_DOCS = [(n, generate_text(100, n), [None, "a", "b"][n % 3]) for n in range(90)]
CLEAN_DOCS += [
    (None, generate_text(100, "no id"), "a"),
    (90, generate_text(5_000, "long"), "b"),
]
CONTAMINATED_DOCS = [(100, f"{generate_text(80, 100)} {BENCHMARK_TEXT}", "a")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (101, CLEAN_DOCS[1][1], "b"),
    (102, f"{CLEAN_DOCS[2][1]} and more", "b"),
]
LOW_QUALITY_DOCS = [
    (200 + n, " | ".join(words(100, f"junk {n}")), "a") for n in range(5)
]
LOW_QUALITY_DOCS += [
    (300 + n, text, "a") for n, text in enumerate([*EDGE_CASE_TEXTS, "again and " * 60])
]
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def write_input_tables(path, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [(n, 1, 0) for n in range(0, 90, 2)] + [(200, 0, 0), (201, None, None)]
    rows = CLEAN_DOCS + CONTAMINATED_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS
    data_dir = write_input_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_TEXT)]
    )
    colliding_columns = {
        name: F.lit(name)
        for name in ("row", "key", "kept", "size", "copies", "document")
    }
    docs = load(spark, data_dir, "documents").withColumns(colliding_columns)
    input_columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(collect_multiset(docs["doc_id", "text", "source"]))

    assert stage_outputs[:3] == [
        Counter(CLEAN_DOCS + CONTAMINATED_DOCS + DUPLICATE_DOCS),
        Counter(CLEAN_DOCS + CONTAMINATED_DOCS),
        Counter(CLEAN_DOCS),
    ]
    words_per_source = Counter(
        source for _, text, source in stage_outputs[3].elements() for _ in text.split()
    )
    total_words = sum(len(text.split()) for _, text, _ in CLEAN_DOCS)
    assert [words_per_source["a"], words_per_source[None]] == pytest.approx(
        [total_words / 6, total_words / 2], abs=100
    )
    assert (
        set(stage_outputs[3]) <= set(CLEAN_DOCS)
        and stage_outputs[4] == stage_outputs[3]
    )
    assert set(collect_multiset(docs[list(colliding_columns)])) == {
        tuple(colliding_columns)
    }
    positions = sorted(8 * row.slot + row.shard for row in docs.collect())
    assert positions == list(range(stage_outputs[4].total()))


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    corpus = corpus_pipeline.run(spark, write_input_tables(tmp_path))
    assert corpus.isEmpty() and corpus.columns[-2:] == ["shard", "slot"]


def test_sizes_and_checksums_use_utf8_bytes(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, documents=[(1, "é", "a"), (2, None, None)])
    assert collect_multiset(queries.token_counts(spark, data_dir)) == {
        (1, 2, 1, False): 1,
        (2, 0, 0, False): 1,
    }
    shards = queries.shard_assignment(spark, data_dir).drop("shard")
    assert collect_multiset(shards) == {
        (1, 3, 235179326, "rows", 0, None): 1,
        (2, 1, 0, "rows", 0, None): 1,
    }
