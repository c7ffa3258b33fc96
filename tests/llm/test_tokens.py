"""Compare token counts with the tokenizer's own encoding of each full text."""

import random

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    get_physical_plan,
    generate_text,
)
from visitplan.llm.tokens import count_tokens, build_token_length_table

TOKENIZER_EDGE_CASES = [
    "I'll  say it's\n\n'so ' s",
    "a<|endoftext|> b <|endoftext|>",
    "x" * 5_000,
    " " * 300,
]


def generate_random_texts():
    rng = random.Random(5)
    fragments = [
        *" \n\t\x1c\x85\u00a0\u2028'.1²",
        "'s",
        "'re",
        "é",
        "word",
        "東",
        "<|endoftext|>",
    ]
    code_point_ranges = [range(0xD800), range(0xE000, 0x34000)]
    return [
        "".join(
            (
                rng.choice(fragments)
                if rng.random() < 0.7
                else chr(rng.choice(code_points))
            )
            for _ in range(30)
        )
        for code_points in code_point_ranges * 400
    ]


@pytest.mark.parametrize("slots", [1, 64, 1 << 17])
def test_token_counts_are_exact_for_any_lookup_table_size(spark, tokenizer_path, slots):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        generate_text(250_000, 1),
        *generate_random_texts(),
    ]
    docs_df = documents(spark, texts).coalesce(2)
    counts_df = count_tokens(
        docs_df,
        tokenizer_path,
        build_token_length_table(docs_df, tokenizer_path, slots),
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert collect_ordered(counts_df, "n_tokens") == expected
    assert "Exchange" not in get_physical_plan(counts_df)


def test_lookup_table_contains_only_frequent_pre_tokens(spark, tokenizer_path):
    docs_df = documents(spark, [" the" * 9 + " rare", " zzyzx" * 5]).coalesce(2)
    length_table = build_token_length_table(docs_df, tokenizer_path)
    multi_token_length = len(Tokenizer.from_file(tokenizer_path).encode(" zzyzx"))
    assert sorted(length_table["length"][length_table["length"] > 0]) == [
        1,
        multi_token_length,
    ]
    assert length_table.itemsize == 9


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []), tokenizer_path.replace("byte_bpe_50k", "word_bpe_49k")
        )
