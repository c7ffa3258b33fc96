"""Test the Jaccard join against a brute-force pairwise comparison in pure Python."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    words,
)
from tests.support import collect_multiset, settings, table
from visitplan.llm.candidates import find_candidate_pairs
from visitplan.llm.components import connected_components
from visitplan.llm.minhash import SimilarityConfig
from visitplan.llm.near_duplicates import drop_near_duplicates, jaccard_join


def shingles(text):
    tokens = (text or "").encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def apply_random_edits(tokens, num_edits, seed):
    rng = random.Random(seed)
    edited_tokens = list(tokens)
    for _ in range(num_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = f"typo{rng.random()}"
    return " ".join(edited_tokens)


def build_corpus():
    variants = [
        apply_random_edits(words(150, "crowd"), 1 + seed % 4, seed)
        for seed in range(40)
    ]
    sliding_windows = [
        " ".join(words(400, "chain")[start : start + 104]) for start in range(0, 160, 8)
    ]
    at_threshold = [generate_text(length, "edge") for length in (84, 104, 105)]
    shared_prefix_texts = [
        f"{generate_text(60, 'passage')} {generate_text(30, seed)}"
        for seed in range(12)
    ]
    long_texts = [
        generate_text(30_000, "long"),
        apply_random_edits(words(30_000, "long"), 100, 0),
    ]
    duplicates = [variants[0]] * 5 + [
        variants[0].replace(" ", "\n "),
        "a b a b a b",
        "b a b a b a b",
    ]
    return [
        *variants,
        *sliding_windows,
        *at_threshold,
        *shared_prefix_texts,
        *long_texts,
        *duplicates,
        *EDGE_CASE_TEXTS,
    ]


def test_pairs_and_clusters_match_brute_force(spark, either_plan):
    texts = build_corpus()
    shingle_sets = list(map(shingles, texts))
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    cluster_ids, degrees, pairs = list(range(len(texts))), Counter(), set()
    for a, b in itertools.combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        total_size = len(shingle_sets[a]) + len(shingle_sets[b])
        if 5 * intersection_size >= 4 * (total_size - intersection_size):
            degrees.update([a, b])
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
            if canonical_ids[a] != canonical_ids[b]:
                pairs.add(
                    (
                        *sorted([canonical_ids[a], canonical_ids[b]]),
                        intersection_size / (total_size - intersection_size),
                    )
                )
    assert 0.8 in {similarity for *_, similarity in pairs}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        join_result = jaccard_join(documents(spark, texts), block_texts=6)
    expected = [
        (n, cluster_ids[n], canonical_ids[n], degrees[n], cluster_ids[n] == n)
        for n in range(len(texts))
    ]
    assert collect_multiset(join_result.documents.drop("key")) == Counter(expected)
    assert collect_multiset(join_result.pairs) == Counter(pairs)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    base_text = generate_text(100, 1)
    duplicate_text = generate_text(100, 2)
    unique_text = generate_text(100, 3)
    expected_rows = [
        (1, base_text, "a"),
        (1, duplicate_text, "a"),
        (None, unique_text, "a"),
        (4, None, None),
    ]
    duplicate_rows = [
        (1, base_text, "a"),
        (2, f"{base_text} more", "a"),
        (None, duplicate_text, "a"),
        (5, "", "a"),
    ]
    assert collect_multiset(
        drop_near_duplicates(
            table(spark, DOCUMENT_SCHEMA, expected_rows + duplicate_rows)
        )
    ) == Counter(expected_rows)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches, comparisons in [(0, 5), (12, 20), (80, 100)]:
        density = grid**matches * (1 - grid) ** (comparisons - matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(matches, comparisons) == pytest.approx(
            tail, rel=1e-4
        )


def test_minhash_agreement_matches_independent_permutations():
    config, texts = SimilarityConfig(), []
    for seed in range(300):
        texts += [generate_text(84, seed), generate_text(104, seed)]
    sketches = config.sketches(config.shingle_sets(pa.array(texts)))
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.006)
    assert agreement.std() == pytest.approx(
        math.sqrt(0.16 / sketches.shape[1]), rel=0.15
    )


def test_prunes_candidates_matching_only_one_lsh_band(spark):
    config = SimilarityConfig()
    sketch = np.arange(config.bands * config.band_size, dtype=np.uint16)
    single_band_match = np.where(sketch < config.band_size, sketch, sketch + 1000)
    rows = [
        (node, 0, values.tobytes())
        for node, values in enumerate([sketch, sketch, single_band_match])
    ]
    nodes_df = table(spark, "node bigint, block bigint, sketch binary", rows)
    candidates = find_candidate_pairs(nodes_df, config, tile_texts=8).collect()
    assert [{row.node, neighbor} for row in candidates for neighbor in row.hosts] == [
        {0, 1}
    ]


def test_connected_components_on_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 200)]
        + [(300, 300)]
    )
    labels = dict(
        connected_components(table(spark, "a bigint, b bigint", edges)).collect()
    )
    for component in [range(61), range(100, 200), [300]]:
        [label] = {labels[node] for node in component}
        assert label in component
