"""Test quality statistics against a pure Python reference, and filtering on held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    get_physical_plan,
    generate_text,
)
from visitplan.llm.quality import STATISTICS, fit_log_ratios, score_quality
from visitplan.llm.tables import load

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_stats(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_and_base_rules_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a", "b#", "é<", " ", " ", "\n", "\r\n", "\v", "\x1c", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    half_repeated = (
        f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}"
    )
    boundary_texts = [
        generate_text(49, 1),
        generate_text(50, 1),
        half_repeated,
        half_repeated.replace(generate_text(50, 2), "x"),
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(300_000, 1), *boundary_texts]
    scored_df = score_quality(documents(spark, texts), np.zeros(8))
    rows = sorted(
        scored_df.select("doc_id", *STATISTICS, "base_failed", "kept").collect()
    )
    assert [row[1:6] for row in rows] == [
        compute_expected_stats(text or "") for text in texts
    ]
    assert [row.base_failed for row in rows[-4:]] == [True, False, False, True]
    assert all(row.kept != row.base_failed for row in rows)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_log_ratio_is_smoothed_mean_over_ngrams(spark):
    trusted_docs = documents(spark, ["good"] * 6)
    raw_docs = documents(spark, ["good", "bad"] * 6)
    docs = documents(spark, ["good", "bad bad", None])
    scored_df = score_quality(docs, fit_log_ratios(trusted_docs, raw_docs))
    good_log_ratio = np.log((6 + 3) / (3 + 3))
    bad_log_ratio = np.log((0 + 3) / (3 + 3))
    assert collect_ordered(scored_df, "log_ratio") == pytest.approx(
        [good_log_ratio, 2 * bad_log_ratio / 3, 0], abs=1e-5
    )


def test_log_ratios_are_zero_without_trusted_documents(spark):
    assert not fit_log_ratios(
        documents(spark, []), documents(spark, ["raw text"])
    ).any()


def test_quality_filter_matches_held_out_labels(spark, medium_dir):
    docs = load(spark, medium_dir, "documents")
    labelled_df = docs.join(load(spark, medium_dir, "labels"), "doc_id")
    log_ratios = fit_log_ratios(
        labelled_df.filter("quality = 1 AND doc_id % 3 > 0"), docs
    )
    scored_df = score_quality(labelled_df.filter("doc_id % 3 = 0"), log_ratios).filter(
        "NOT base_failed"
    )
    assert set(scored_df.select("quality", "kept").collect()) == {(0, False), (1, True)}
