"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import itertools
import random
import re
from collections import Counter

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    words,
)
from tests.support import collect_multiset, table
from visitplan.llm.decontamination import (
    MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW_SIZE,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def has_overlap(text, item):
    text, item = (
        re.findall(r"[^\W_]+", (raw_text or "").lower()) for raw_text in (text, item)
    )
    size, max_mismatches = (
        (WINDOW_SIZE, MAX_SUBSTITUTIONS)
        if len(item) >= WINDOW_SIZE
        else (len(item), len(item) > 2)
    )
    return size > 0 and any(
        sum(a != b for a, b in zip(text[i : i + size], item[j : j + size]))
        <= max_mismatches
        for i in range(len(text) - size + 1)
        for j in range(len(item) - size + 1)
    )


def test_masks_tolerate_substitutions_at_any_position():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for start in range(WINDOW_SIZE - len(mask) + 1)
    ]
    for substitutions in itertools.combinations(range(WINDOW_SIZE), MAX_SUBSTITUTIONS):
        assert any(placement.isdisjoint(substitutions) for placement in placements)


def test_multi_pass_overlaps_match_brute_force(spark, either_plan):
    rng = random.Random(3)
    items = [generate_text(length, length) for length in (7, 8, 12, 13, 14, 25)] + [
        None,
        "",
    ]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(240):
        passage = items[seed % 6].split()
        for i in rng.sample(range(len(passage)), rng.randint(0, 4)):
            passage[i] = "changed"
        texts.append(
            " ".join([*words(seed % 5, -seed), *passage, *words(seed % 7, f"{seed}")])
        )
    overlaps_df = find_overlaps(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, enumerate(items)), 80
    )
    expected = {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        if has_overlap(text, item)
    }
    assert (
        set(collect_multiset(overlaps_df.select("key.doc_id", "item_id"))) == expected
    )
    assert {item_id for _, item_id in expected} == {0, 1, 2, 3, 4, 5}


def test_short_items_match_exactly_or_with_one_substitution(spark):
    items = {
        size: [f"w{size}x{i}" for i in range(size)] for size in range(1, WINDOW_SIZE)
    }
    texts, expected = [], Counter()
    for size, item in items.items():
        texts += [" ".join(item[1:]), " ".join(item[:-1])]
        for count, padding in itertools.product(range(3), (0, 9)):
            for substitutions in itertools.combinations(range(size), count):
                if count == 0 or (count == 1 and size > 2):
                    expected[len(texts), size, padding, padding + size, 0, count] += 1
                # The modified passages are synthetic test data.
                passage = [
                    "changed" if i in substitutions else word
                    for i, word in enumerate(item)
                ]
                texts.append(
                    " ".join([*words(padding, 1), *passage, *words(padding, 2)])
                )
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(size, " ".join(item)) for size, item in items.items()],
    )
    overlaps_df = find_overlaps(documents(spark, texts), benchmark)
    assert (
        collect_multiset(overlaps_df.withColumn("key", overlaps_df["key.doc_id"]))
        == expected
    )


def test_locates_case_insensitive_overlap_at_end_of_long_text(spark):
    item = words(30, "item")
    text = f"{generate_text(50_000, 1)}\n{', '.join(item[10:]).upper()}!"
    overlaps_df = find_overlaps(
        documents(spark, [text]),
        table(spark, BENCHMARK_SCHEMA, [(9, " ".join(item))] * 2),
    )
    start = 50_000 - MAX_SUBSTITUTIONS
    assert collect_multiset(overlaps_df.drop("key")) == Counter(
        [(9, start, 50_020, 10 - MAX_SUBSTITUTIONS, 0)]
    )


def test_flags_and_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    leaked_text = generate_text(20, "leak")
    clean_text = generate_text(20, "clean")
    rows = [
        (1, leaked_text, "a"),
        (1, leaked_text, "a"),
        (None, leaked_text, "a"),
        (1, clean_text, "a"),
        (None, None, None),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    benchmark = table(spark, BENCHMARK_SCHEMA, [(None, leaked_text), (2, leaked_text)])
    flags = [(True, 2, 20)] * 3 + [(False, 0, 0)] * 2
    assert collect_multiset(flag_contamination(docs, benchmark)) == Counter(
        map(tuple.__add__, rows, flags)
    )
    assert collect_multiset(drop_contaminated(docs, benchmark)) == Counter(rows[3:])
    assert collect_multiset(
        drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, []))
    ) == Counter(rows)
