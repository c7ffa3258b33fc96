"""Test obfuscated term matching, lexicon training and held-out evaluation. Insults are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    get_physical_plan,
    generate_text,
    words,
)
from tests.support import collect_multiset, table
from visitplan.llm.folding import TextNormaliser
from visitplan.llm.queries import TOXIC_SCORE, toxicity_scores
from visitplan.llm.tables import load
from visitplan.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


def train_lexicon(spark, toxic_texts, clean_texts, **options):
    labels_df = table(
        spark, LABEL_SCHEMA, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    return learn_lexicon(
        documents(spark, toxic_texts + clean_texts), labels_df, **options
    )


def get_toxicity_flags(spark, lexicon, texts):
    scores = collect_ordered(score_toxicity(documents(spark, texts), lexicon), "score")
    return [score >= TOXIC_SCORE for score in scores]


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1o$er",
        "lоѕеr",
        "ｌｏｓｅｒ",
        "lösér",
        "lo\u200bser",
        "loser$$$",
        "@loser!",
    ],
)
def test_normalises_obfuscated_words(disguise):
    assert TextNormaliser().words(f"you {disguise}") == TextNormaliser().words(
        "you loser"
    )


def test_numbers_and_prices_are_not_treated_as_leetspeak():
    assert TextNormaliser().words("1053, $5 or 7!") == ["1053", "5", "or", "7"]


def test_scoring_sums_weights_skips_exceptions_and_normalises_by_length(spark):
    terms = {"trash": 2.0, "idiot*": 3.0, "go away": 1.0}
    lexicon = Lexicon(
        terms, ["trash can", "take out the trash"], bias=-2.0, length_power=0.5
    )
    weights = {
        "trash trash": 4,
        "tr4sh, 1d10ts. Go\naway": 6,
        "trashy antidiot": 0,
        "a trash can trash": 2,
        "take out the trash trash": 2,
        f"{generate_text(200_000, 1)} idiot": 3,
        "": 0,
        None: 0,
    }
    scored_df = score_toxicity(documents(spark, weights), lexicon)
    lengths = [len((text or "").split()) for text in weights]
    logits = [
        w * math.sqrt(200 / (100 + n)) - 2 for w, n in zip(weights.values(), lengths)
    ]
    assert collect_ordered(scored_df, "score") == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in logits]
    )
    assert collect_ordered(scored_df, "terms")[:3] == [
        ["trash"],
        ["go away", "idiot*", "trash"],
        [],
    ]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_learns_injected_insult_but_not_cooccurring_words(spark):
    texts = [f"{generate_text(60, n)} {'zorblat' * (n % 5 == 0)}" for n in range(200)]
    texts += [f"{generate_text(60, 0)} bystander zorblat"] * 20 + EDGE_CASE_TEXTS
    labels = [(n, int("zorblat" in (text or ""))) for n, text in enumerate(texts)]
    labels += [(1, None), (None, 1), (9_999, 1)]
    lexicon = learn_lexicon(
        documents(spark, texts), table(spark, LABEL_SCHEMA, labels), max_examples=180
    )
    unseen_df = documents(
        spark, [f"{generate_text(60, -1)} Z0RBL4T", f"{generate_text(60, 0)} bystander"]
    )
    toxic_score, clean_score = collect_ordered(
        score_toxicity(unseen_df, lexicon), "score"
    )
    assert toxic_score > 0.9 and clean_score < 0.1


@pytest.mark.parametrize("ending", ["", "reply {}"], ids=["exact", "near"])
def test_heavily_duplicated_toxic_text_does_not_mask_other_insults(spark, ending):
    # The insults are synthetic; the last one is rare.
    insults = ["zorblat"] * 19 + ["quaxhead"] * 18 + ["snyjwick"] * 3
    duplicates = [
        f"{generate_text(6_000, 'rant')} zorblat {ending.format(n)}" for n in range(200)
    ]
    toxic_texts = [
        f"{generate_text(60, n)} {insult}" for n, insult in enumerate(insults)
    ]
    lexicon = train_lexicon(
        spark, duplicates + toxic_texts, [generate_text(60, n) for n in range(40, 400)]
    )
    unseen_texts = [generate_text(60, n) for n in range(400, 440)]
    assert all(
        get_toxicity_flags(
            spark,
            lexicon,
            [f"{text} {word}" for text, word in zip(unseen_texts, insults)],
        )
    )
    assert not any(get_toxicity_flags(spark, lexicon, unseen_texts))


def test_learns_thousands_of_distinct_insults(spark):
    # Use single ideographs as synthetic insults because they share no stems.
    insults = [chr(0x4E00 + n) for n in range(4_200)]
    toxic_texts = [f"{insult} {n}" for n, insult in enumerate(insults * 3)]
    clean_texts = [str(n) for n in range(5 * len(toxic_texts))]
    lexicon = train_lexicon(
        spark, toxic_texts, clean_texts, max_examples=len(toxic_texts + clean_texts)
    )
    assert all(get_toxicity_flags(spark, lexicon, insults))


def test_training_deduplicates_texts_using_majority_label(spark):
    toxic_texts = [f"{generate_text(30, n)} zorblat" for n in range(10)]
    clean_texts = [generate_text(30, n) for n in range(10, 60)]
    lexicon = train_lexicon(
        spark,
        toxic_texts + toxic_texts[:1] * 30 + clean_texts[:1],
        clean_texts + clean_texts[:1] * 5,
    )
    assert lexicon == train_lexicon(spark, toxic_texts, clean_texts)


def test_distributed_training_produces_same_lexicon(spark):
    toxic_texts = [f"{generate_text(5 * n, n)} zorblat" for n in range(20)]
    clean_texts = [generate_text(n, n) for n in range(20, 100)] + EDGE_CASE_TEXTS
    lexicon = train_lexicon(spark, toxic_texts, clean_texts, hits_per_task=99)
    assert lexicon == train_lexicon(spark, toxic_texts, clean_texts)
    assert get_toxicity_flags(spark, lexicon, ["zorblat", generate_text(60, -1)]) == [
        True,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None)]])
def test_returns_default_lexicon_when_a_label_class_is_missing(spark, labels):
    assert (
        learn_lexicon(
            documents(spark, EDGE_CASE_TEXTS), table(spark, LABEL_SCHEMA, labels)
        )
        == Lexicon()
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_root, tmp_path):
    data_dir = str(sample_root / "sf0.1")
    labels_df = load(spark, data_dir, "labels")
    scored_df = toxicity_scores(spark, data_dir)
    confusion_matrix = collect_multiset(
        scored_df.filter("held_out").join(labels_df, "doc_id")["predicted", "toxic"]
    )
    assert confusion_matrix[1, 1] > 5 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )

    small_dir = sample_root / "sf0.001"
    flipped_label = F.expr(
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic)"
    )
    flipped_df = load(spark, str(small_dir), "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(small_dir / "documents.parquet")
    assert collect_multiset(toxicity_scores(spark, str(tmp_path))) == collect_multiset(
        toxicity_scores(spark, str(small_dir))
    )
