"""Test the indexed secret scan against a brute-force regex scan. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_arrow_table, collect_multiset
from visitplan.llm.queries import secret_findings
from visitplan.llm.secret_scan import (
    RULES,
    Rule,
    find_candidate_documents,
    find_secrets,
    build_trigram_index,
)
from visitplan.llm.trigram_query import MATCH_ALL, build_trigram_query

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
PATTERNS = [
    r"ab(cd|e)?fg+h",
    r"(?i)x[yz]{2,3}(abc)*k.l(mno)+",
    r"\bfoo(?!bar)\d|é[^a]bc{0,9}",
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in RULES)])
@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(data=strategies.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(
        strategies.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)
    )
    assert matches_query(build_trigram_query(pattern), text)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("abc|d") == build_trigram_query(r"abc\p{L}") == MATCH_ALL


def test_intersects_posting_lists_and_uses_persisted_index(spark, tmp_path):
    docs = documents(spark, ["é TOKEN", "tok oke", "ken, oke, tok", None])
    build_trigram_index(docs).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = Rule("word", "(?i)token")
    candidates_df = find_candidate_documents(
        index_df, {"word": build_trigram_query(rule.pattern)}
    )
    assert sorted(row.key.doc_id for row in candidates_df.collect()) == [0, 2]
    assert collect_multiset(
        find_secrets(docs, [rule], index_df).drop("key")
    ) == Counter([("word", 2, 7)])
    assert find_secrets(docs, [rule], index_df.filter("key.doc_id > 0")).isEmpty()


def test_findings_match_brute_force(spark, either_plan):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        " = ",
        ":",
        '"',
        "=",
        " ",
        "🙂",
        "\n",
        "short",
        HEX,
    ]
    fragments += [
        ACCESS,
        ACCESS[:15],
        HEX[:31],
        "ghp_" + "x" * 36,
        "-----BEGIN RSA PRIVATE KEY-----",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(100_000, 1)} passwd={HEX}",
        f"{HEX} " * 2_000,
    ]
    expected = Counter(
        (doc_id, rule.kind, *match.span())
        for doc_id, text in enumerate(texts)
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_length
    )
    docs = documents(spark, texts)
    assert (
        collect_multiset(
            find_secrets(docs.union(docs))["key.doc_id", "kind", "start", "end"]
        )
        == expected
    )


def test_digest_hashes_base_kind_findings_in_order(spark, tmp_path):
    text = f"🙂 token: '{HEX}' {ACCESS} xoxb-0000000000 token=secret = swallowed"
    rows = [(1, text), (1, text), (2, None)]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    base_findings = "assign:2:42,hex:10:42,access:44:64"
    findings_row = (
        1,
        1,
        1,
        1,
        hashlib.sha256(base_findings.encode()).hexdigest(),
        f"{base_findings},slack_token:65:80",
    )
    no_findings_row = (2, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    assert collect_multiset(secret_findings(spark, str(tmp_path))) == Counter(
        [findings_row, findings_row, no_findings_row]
    )
