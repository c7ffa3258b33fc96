"""Queries that run each corpus operator on a data directory and return one row per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.llm.columns import document_key, text_or_empty, word_count
from visitplan.llm.decontamination import flag_contamination
from visitplan.llm.extraction import extract_main_text, train_extractor
from visitplan.llm.joins import skew_aware_join
from visitplan.llm.mixing import assign_cyclic_weights, plan_mix
from visitplan.llm.near_duplicates import jaccard_join
from visitplan.llm.quality import STATISTICS, fit_log_ratios, score_quality
from visitplan.llm.secret_scan import BASE_RULES, RULES, find_secrets
from visitplan.llm.sharding import assign_shards
from visitplan.llm.surrogates import pseudonymise_personal_data
from visitplan.llm.tables import load, load_trusted_documents
from visitplan.llm.tokens import count_tokens
from visitplan.llm.toxicity import learn_lexicon, score_toxicity

TOKEN_LIMIT = 512
TOXIC_SCORE = 0.3
SURROGATE_SECRET_SETTING = "spark.visitplan.surrogateSecret"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, using the byte-level BPE in ``TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(load(spark, data_dir, "documents"), tokenizer_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched item count and longest overlap."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled shards with equal row counts."""
    digests = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(materialize(digests), shards=8).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in each text with surrogates and count the replacements.

    Set `SURROGATE_SECRET_SETTING` for results shared externally, as the default secret is public.
    """
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, "visitplan")
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise_personal_data(docs, secret).select(
        "doc_id", "text", F.size("entity_kinds").cast("bigint").alias("n_entities")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of `BASE_RULES` matches."""
    docs = load(spark, data_dir, "documents")
    rule_order = F.array_position(F.lit([rule.kind for rule in RULES]), F.col("kind"))
    span = F.struct("start", rule_order.alias("order"), "kind", "end")
    findings = (
        find_secrets(docs)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(span)).alias("all"))
    )
    keys = materialize(docs.select(document_key().alias("key")))
    spans = F.coalesce("all", F.array())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return skew_aware_join(keys, findings, "key", "left").select(
        "key.doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = load(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes), F.col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags, using documents labelled good as the trusted set."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_log_ratios(load_trusted_documents(spark, data_dir), docs)
    )
    return scored.select("doc_id", *STATISTICS, "base_failed", "kept", "log_ratio")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at word 5-gram Jaccard similarity >= 0.8."""
    joined = jaccard_join(load(spark, data_dir, "documents"))
    return joined.documents.select("doc_id", "class_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split's labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    lexicon = learn_lexicon(docs, load(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages with semantic article markup."""
    pages = load(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
