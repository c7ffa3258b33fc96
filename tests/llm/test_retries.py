"""Test that operators that count, number or persist rows are deterministic under task retries."""

import re

import pytest
from pyspark import TaskContext

from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_multiset, table
from visitplan.llm.decontamination import flag_contamination
from visitplan.llm.mixing import assign_cyclic_weights, plan_mix
from visitplan.llm.near_duplicates import jaccard_join
from visitplan.llm.sharding import assign_shards
from visitplan.llm.surrogates import pseudonymise_personal_data

# The IP addresses are synthetic.
ROWS = [
    (n % 50, f"{generate_text(60, n % 20)} 192.0.2.{n % 7}", "abc"[n % 3])
    for n in range(60)
]
OPERATORS = {
    "leaks": flag_contamination,
    "shards": lambda docs, _: assign_shards(docs),
    "surrogates": lambda docs, _: pseudonymise_personal_data(docs, "k").drop(
        "entity_kinds"
    ),
    "mix": lambda docs, _: plan_mix(docs, assign_cyclic_weights(docs)),
    "classes": lambda docs, _: jaccard_join(docs).documents.drop("key"),
}


def inject_task_failure(df):
    """Return the same rows, but fail each task's first attempt after it reads the last batch."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task is made to fail.")

    return df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_produces_same_result(spark, name):
    if re.fullmatch(r"local(\[[^,]*])?", spark.sparkContext.master):
        pytest.skip("This master gives a task only one attempt.")
    docs = table(spark, DOCUMENT_SCHEMA, ROWS)
    benchmark = table(spark, "item_id bigint, text string", [(1, generate_text(20, 1))])
    operator = OPERATORS[name]
    assert collect_multiset(
        operator(inject_task_failure(docs), benchmark)
    ) == collect_multiset(operator(docs, benchmark))
