"""Secret scanning with a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. The query is evaluated against the
postings for each document, and the regex runs only on the candidate documents that satisfy it. A
rule with no required trigrams falls back to a full scan.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitplan.llm.columns import document_key, explode_range, text_or_empty
from visitplan.llm.joins import SideTable
from visitplan.llm.trigram_query import MATCH_ALL, Query, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. The pattern must behave the same in Java and Python's ``re``.

    Matching is leftmost and non-overlapping. Matches whose ``value_group`` is shorter than
    ``min_length`` characters are filtered out afterwards.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings of ``trigram`` (a hash of three bytes of lowercased text) and document ``key``.

    The index can be stored sorted by trigram and reused with any rules. If evaluated lazily, only
    postings for the queried trigrams are built, because Spark pushes that filter below the shuffle.
    """
    texts = docs.select(
        document_key().alias("key"),
        F.lower(text_or_empty()).cast("binary").alias("bytes"),
    )
    positions = texts.select("*", explode_range(1, F.length("bytes") - 2).alias("at"))
    trigram = F.hash(F.substring("bytes", F.col("at"), 3))
    return positions.select(trigram.alias("trigram"), "key").distinct()


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per finding: ``key`` (document ID and text hash), ``kind``, ``start``, ``end``.

    Spans cover the full match as zero-based, end-exclusive code point offsets. Findings of
    different kinds may overlap. ``index`` is a stored `build_trigram_index` result for ``docs``.
    Null and empty texts have no findings, and findings from duplicate rows are deduplicated.
    """
    if len({rule.kind for rule in rules}) != len(rules) or not rules:
        raise ValueError("Give at least one rule, and each a kind of its own.")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    if indexed_queries:
        postings = build_trigram_index(docs) if index is None else index
        texts = SideTable(find_candidate_documents(postings, indexed_queries)).attach(
            texts, "key", "left"
        )

    def apply_rule(rule: Rule) -> Column:
        lengths = F.when(F.col("text").rlike(rule.pattern), _match_lengths(rule))
        is_candidate = F.array_contains("kinds", rule.kind)
        return (
            F.when(is_candidate, lengths) if rule.kind in indexed_queries else lengths
        )

    per_rule = texts.select(
        "key", F.posexplode(F.array(*map(apply_rule, rules))).alias("rule", "all")
    )
    matches = per_rule.select(
        "key", "rule", F.posexplode("all").alias("number", "match")
    )
    return _compute_match_spans(
        matches.select("key", "rule", "number", "match.*").distinct(), rules
    )


def find_candidate_documents(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the ``key`` and matching ``kinds`` of documents that satisfy at least one query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.filter(F.col("trigram").isin(*map(_trigram_id, query_trigrams)))
    doc_trigrams = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array(
        *(F.when(_query_to_predicate(query), kind) for kind, query in queries.items())
    )
    return doc_trigrams.select("key", F.array_compact(kinds).alias("kinds")).filter(
        F.size("kinds") > 0
    )


def _trigram_id(trigram: str) -> Column:
    return F.hash(F.lit(trigram).cast("binary"))


def _query_to_predicate(term: str | Query) -> Column:
    if isinstance(term, str):
        return F.array_contains("held", _trigram_id(term))
    return reduce(
        operator.and_ if term.needs_all else operator.or_,
        map(_query_to_predicate, term.terms),
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of the preceding ``gap``, ``whole`` match and ``value`` for each match."""
    parts = {
        "gap": F.split("text", rule.pattern),
        "whole": F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        "value": F.regexp_extract_all("text", F.lit(rule.pattern), rule.value_group),
    }
    return F.arrays_zip(
        *(F.transform(part, F.length).alias(name) for name, part in parts.items())
    )


def _compute_match_spans(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute offsets from a running sum of lengths, then drop matches whose value is too short."""
    running_window = Window.partitionBy("key", "rule").orderBy("number")
    with_end = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("whole")).over(running_window)
    )
    min_length = F.lit([rule.min_length for rule in rules])[F.col("rule")]
    return with_end.filter(F.col("value") >= min_length).select(
        "key",
        F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind"),
        (F.col("end") - F.col("whole")).alias("start"),
        "end",
    )
