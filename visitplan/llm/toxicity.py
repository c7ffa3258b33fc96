"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents.

Each text is normalised, then scanned for all terms and exception phrases in a single Aho-Corasick
pass. The weights of terms outside exception phrases are summed, normalised by a power of the text
length and passed through the logistic function.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.llm.fitting import bounded_sample, minimise
from visitplan.llm.folding import TextNormaliser
from visitplan.llm.minhash import SimilarityConfig
from visitplan.llm.workers import chunk_texts, map_texts, cache_per_worker, python_text

MAX_EXAMPLES = 30_000
HITS_PER_TASK = 3_000_000

# Common English insults, and benign phrases that would otherwise be false positives.
SEED_TERMS = (
    "asshole, bastard, bitch, cretin, dumbass, fuck*, idiot*, imbecile, kill yourself, loser, "
    "losers, moron*, scum, scumbag, shut up, stupid"
).split(", ")
SEED_EXCEPTIONS = (
    "bastard sword, circus clown, clown fish, idiot proof, idiot savant, no stupid questions, "
    "pond scum, soap scum, take out the trash, trash bag, trash can"
).split(", ")

_SEED_TERM_WEIGHT = 4.0
_TYPICAL_WORDS = 100
_LENGTH_POWERS = (0.25, 0.5, 1.0)
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_EVIDENCE = 2.5
_TERMS_PER_FLUSH = 500_000
_LASSO, _RIDGE = 0.1, 0.005
# Multiples of this step sum without rounding error, so the fit is independent of partitioning.
_QUANTISATION_STEP = 2.0**-30


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing ``*`` makes a term a prefix match."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, _SEED_TERM_WEIGHT)
    )
    exceptions: Sequence[str] = tuple(SEED_EXCEPTIONS)
    bias: float = -4.0
    length_power: float = 0.5


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``terms`` (the matched lexicon terms, sorted).

    Reads only the text column and requires no shuffle. Texts with no matches, including null and
    empty ones, are scored from the bias alone.
    """
    terms = list(lexicon.terms)
    weights = list(lexicon.terms.values())
    get_matcher = cache_per_worker(
        docs.sparkSession, _Matcher, terms, list(lexicon.exceptions)
    )
    bias, power = lexicon.bias, lexicon.length_power

    def score_batch(texts: pa.Array) -> dict[str, Sequence]:
        results = [get_matcher().count(text) for text in texts.to_pylist()]
        totals = np.array(
            [sum(weights[t] * n for t, n in hits.items()) for hits, _ in results]
        )
        lengths = np.array([n_words for _, n_words in results])
        return {
            "score": _logistic(bias + totals * _length_factor(lengths, power)),
            "terms": [
                sorted(terms[term_id] for term_id in hits) for hits, _ in results
            ],
        }

    fields = {"score": pa.float64(), "terms": pa.list_(pa.string())}
    return docs.withColumns(map_texts(score_batch, fields))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    hits_per_task: int = HITS_PER_TASK,
) -> Lexicon:
    """Extend a lexicon and refit its weights on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Labels other than 0 or 1 are ignored, and
    texts are deduplicated. All words and stems significantly more frequent in toxic texts are
    added. Sparse logistic regression then fits the weights, dropping terms that merely co-occur
    with toxic ones. Returns ``seed_lexicon`` if either class has no examples.

    A *hit* is a term matched in a text. Up to ``hits_per_task`` hits are fitted on the driver;
    larger inputs stay distributed, at the cost of one pass per iteration. Both paths use all hits.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    toxic_rate = examples.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return seed_lexicon
    normaliser = TextNormaliser()
    seed_patterns = {
        _to_search_pattern(term, normaliser) for term in seed_lexicon.terms
    }
    candidates = _find_candidate_terms(
        examples, min(toxic_rate, _deduplicated_toxic_rate(examples))
    )
    terms = [
        *seed_lexicon.terms,
        *(
            term
            for term in candidates
            if _to_search_pattern(term, normaliser) not in seed_patterns
        ),
    ]
    hits = _count_hits(examples, terms, seed_lexicon.exceptions)
    prior = np.array(
        [seed_lexicon.bias, *(seed_lexicon.terms.get(term, 0.0) for term in terms)]
    )
    power, best_params = _fit(hits, prior, hits_per_task)
    bias, *weights = best_params.round(4).tolist()
    term_weights = {term: weight for term, weight in zip(terms, weights) if weight > 0}
    return replace(seed_lexicon, terms=term_weights, bias=bias, length_power=power)


class _Matcher:
    """A single Aho-Corasick automaton over all terms and exception phrases."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._folding = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = _to_search_pattern(phrase, self._folding)
            if pattern.strip():
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return counts by term ID of matches starting outside exceptions, and the word count."""
        words = self._folding.words(text)
        matches = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if self._automaton
            else []
        )
        excluded_positions = {
            position
            for end, (term_id, length) in matches
            if term_id is None
            for position in range(end - length + 1, end)
        }
        term_ids = (
            term_id
            for end, (term_id, length) in matches
            if end - length + 1 not in excluded_positions
        )
        return Counter(term_ids), len(words)


def _to_search_pattern(phrase: str, normaliser: TextNormaliser) -> str:
    return (
        " " + " ".join(normaliser.words(phrase)) + ("" if phrase.endswith("*") else " ")
    )


def _length_factor(n_words: np.ndarray, power: float) -> np.ndarray:
    return (2 * _TYPICAL_WORDS / (n_words + _TYPICAL_WORDS)) ** power


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled documents and deduplicate by text, taking the majority label across IDs.

    Ties and IDs with conflicting labels both resolve to toxic.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropna()
    )
    sampled = bounded_sample(valid_labels, F.xxhash64("doc_id", "toxic"), limit)
    labelled = docs.select("doc_id", python_text()).join(F.broadcast(sampled), "doc_id")
    deduplicated = labelled.groupBy("doc_id").agg(
        *(F.max(c).alias(c) for c in ("text", "toxic"))
    )
    majority_label = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    return materialize(deduplicated.groupBy("text").agg(majority_label))


def _deduplicated_toxic_rate(examples: DataFrame) -> float:
    """Return the toxic rate after deduplicating on label and minimum shingle hash.

    Near-duplicates of one toxic text would otherwise inflate the base rate other terms must exceed.
    """

    def compute_min_hashes(texts: pa.Array) -> dict[str, list]:
        return {
            "least": [
                shingles[0].tobytes()
                for shingles in SimilarityConfig().shingle_sets(texts)
            ]
        }

    hashed = examples.withColumns(map_texts(compute_min_hashes, {"least": pa.binary()}))
    return hashed.select("least", "toxic").distinct().agg(F.avg("toxic")).first()[0]


def _find_candidate_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return all words and stems whose texts have a toxic rate significantly above ``base_rate``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normaliser = TextNormaliser()
        counts = (Counter(), Counter())
        for batch in batches:
            texts = (
                text
                for chunk in chunk_texts(batch["text"])
                for text in chunk.to_pylist()
            )
            for text, label in zip(texts, batch["toxic"].to_pylist()):
                words = set(normaliser.words(text))
                stems = {
                    f"{w[:n]}*" for n in _STEM_LENGTHS for w in words if len(w) >= n
                }
                counts[label].update(words | stems)
                if len(counts[label]) > _TERMS_PER_FLUSH:
                    yield _flush_term_counts(counts[label], label)
        yield from (
            _flush_term_counts(counter, label)
            for label, counter in enumerate(counts)
            if counter
        )

    partial_counts = examples.mapInArrow(
        count_terms, "term string, texts bigint, toxic bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("texts", "toxic"))
    )
    n_texts, n_toxic = F.col("texts"), F.col("toxic")
    z_score = (n_toxic - base_rate * n_texts - 0.5) / F.sqrt(
        n_texts * base_rate * (1 - base_rate)
    )
    candidates = totals.filter(
        (z_score >= _MIN_EVIDENCE) & (n_toxic >= 2) & (n_toxic >= n_texts / 3)
    )
    return sorted(candidates.select("term").toArrow()["term"].to_pylist())


def _flush_term_counts(counter: Counter[str], label: int) -> pa.RecordBatch:
    n_texts = np.fromiter(counter.values(), np.int64)
    batch = pa.record_batch(
        {"term": list(counter), "texts": n_texts, "toxic": n_texts * label}
    )
    counter.clear()
    return batch


def _count_hits(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> DataFrame:
    get_matcher = cache_per_worker(
        examples.sparkSession, _Matcher, terms, list(exceptions)
    )

    def count_batch(texts: pa.Array) -> dict[str, list]:
        results = [get_matcher().count(text) for text in texts.to_pylist()]
        return {
            "terms": [list(hits) for hits, _ in results],
            "counts": [list(hits.values()) for hits, _ in results],
            "n_words": [n_words for _, n_words in results],
        }

    int_list_type = pa.list_(pa.int32())
    fields = {"terms": int_list_type, "counts": int_list_type, "n_words": pa.int64()}
    return materialize(
        examples.withColumns(map_texts(count_batch, fields)).drop("text")
    )


def _fit(
    hits: DataFrame, prior: np.ndarray, hits_per_task: int
) -> tuple[float, np.ndarray]:
    """Return the length power with the lowest regularised loss, and its fitted parameters.

    The parameter vector is the bias followed by the non-negative term weights.
    """
    objective = _build_objective(hits, hits_per_task)
    l1_penalty = np.r_[0, np.where(prior[1:] == 0, _LASSO, 0)]

    def compute_gradient(param_matrix: np.ndarray) -> np.ndarray:
        return (
            objective(param_matrix)[:, 1:]
            + l1_penalty
            + _RIDGE * (param_matrix - prior)
        )

    initial_params = np.tile(prior, (len(_LENGTH_POWERS), 1))
    fitted = minimise(
        compute_gradient, initial_params, 200, np.r_[-np.inf, np.zeros(len(prior) - 1)]
    )
    losses = (
        objective(fitted)[:, 0]
        + fitted @ l1_penalty
        + _RIDGE / 2 * np.square(fitted - prior).sum(axis=1)
    )
    return _LENGTH_POWERS[losses.argmin()], fitted[losses.argmin()]


def _build_objective(
    hits: DataFrame, hits_per_task: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums `_loss_and_gradient` over all hits.

    The hits are collected to the driver only if they fit in a single task.
    """
    n_tasks = math.ceil(hits.agg(F.sum(F.size("terms"))).first()[0] / hits_per_task)
    if n_tasks <= 1:
        batches = hits.toArrow().combine_chunks().to_batches()
        return lambda param_matrix: sum(
            _loss_and_gradient(batch, param_matrix) for batch in batches
        )
    repartitioned = materialize(hits.repartition(n_tasks))
    return lambda param_matrix: _distributed_loss_and_gradient(
        repartitioned, param_matrix
    )


def _distributed_loss_and_gradient(
    hits: DataFrame, param_matrix: np.ndarray
) -> np.ndarray:
    broadcast_params = hits.sparkSession.sparkContext.broadcast(param_matrix)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.ravel(
            sum(
                (
                    _loss_and_gradient(batch, broadcast_params.value)
                    for batch in batches
                ),
                0.0,
            )
        )
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums = hits.mapInArrow(sum_partition, "place bigint, part double")
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    broadcast_params.destroy()
    return totals["total"].to_numpy().reshape(len(param_matrix), -1)


def _loss_and_gradient(hits: pa.RecordBatch, param_matrix: np.ndarray) -> np.ndarray:
    """Return one row per length power and its parameters: the log loss followed by its gradient."""
    labels = hits["toxic"].to_numpy()
    n_words = hits["n_words"].to_numpy()
    term_ids = hits["terms"]
    rows = np.repeat(np.arange(len(hits)), term_ids.value_lengths().to_numpy())
    columns = term_ids.flatten().to_numpy()
    counts = hits["counts"].flatten().to_numpy()

    def quantise(values: np.ndarray) -> np.ndarray:
        return np.round(values / _QUANTISATION_STEP) * _QUANTISATION_STEP

    def evaluate(power: float, params: np.ndarray) -> np.ndarray:
        factors = _length_factor(n_words, power)
        weights = params[1:]
        logits = params[0] + factors * np.bincount(
            rows, counts * weights[columns], len(hits)
        )
        errors = _logistic(logits) - labels
        losses = np.logaddexp(0, (1 - 2 * labels) * logits)
        weight_gradient = np.bincount(
            columns, counts * quantise(errors * factors)[rows], len(weights)
        )
        return np.r_[quantise(losses).sum(), quantise(errors).sum(), weight_gradient]

    return np.array(
        [evaluate(power, params) for power, params in zip(_LENGTH_POWERS, param_matrix)]
    )
