"""Test helpers for building small synthetic corpora and inspecting results."""

import random

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "tie tie",
    "tie tie",
    "né 東京 🙂\0 x\u00a0y\r\n\r\nz",
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er in on ur".split()


def words(count, seed):
    """Generate synthetic words whose 5-grams are unique with high probability."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(words(word_count, seed))


def documents(spark, texts):
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def collect_ordered(df, column):
    """Collect a column's values in ascending ``doc_id`` order."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
