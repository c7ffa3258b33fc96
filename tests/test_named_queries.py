"""Compare each named query with its equivalent SQL, or check determinism if it has none."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.support import assert_same_table, run_sql
from visitplan.cluster.skew import HEAVY_ROWS_SETTING
from visitplan.plans.catalog import EQUIVALENT_SQL, QUERIES

WITHOUT_SQL = [name for name in QUERIES if name not in EQUIVALENT_SQL]

# Deliberately far from the defaults: low skew threshold, shuffle joins, ANSI off, unusual time zone.
ALTERNATE_CONF = {
    HEAVY_ROWS_SETTING: 6,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Pacific/Chatham",
}
EMPTY_INPUT_ROW_COUNTS = {
    "score_built_schedule": 1,
    "compare_methods": 4,
    "learn_day_weights": 6,
}


@pytest.fixture(scope="module")
def results(request, spark, small_dir, odd_dir, empty_dir, tmp_path_factory):
    """Yield result futures keyed by (case, query name).

    Queries run concurrently because each is too small to use all cores.
    """
    reversed_tables = {
        name: rows[::-1] for name, rows in odd_tables.generate_tables().items()
    }
    reversed_dir = odd_tables.write(
        tmp_path_factory.mktemp("reversed"), reversed_tables
    )
    alternate_session = spark.newSession()
    for key, value in ALTERNATE_CONF.items():
        alternate_session.conf.set(key, value)
    cases = {
        "sample": (spark, small_dir, EQUIVALENT_SQL),
        "odd, reversed": (alternate_session, reversed_dir, QUERIES),
        "odd": (spark, odd_dir, WITHOUT_SQL),
        "empty": (spark, empty_dir, QUERIES),
    }
    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = {item.callspec.params["name"] for item in tests}

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case, name): pool.submit(run_query, name, session, data_dir)
        for case, (session, data_dir, names) in cases.items()
        for name in names
        if name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EQUIVALENT_SQL)
def test_matches_sql_on_sample_tables(results, small_dir, name):
    assert_same_table(
        results["sample", name].result(), run_sql(EQUIVALENT_SQL[name], small_dir)
    )


@pytest.mark.parametrize("name", EQUIVALENT_SQL)
def test_matches_sql_on_edge_case_tables_with_alternate_conf(results, odd_dir, name):
    expected = run_sql(EQUIVALENT_SQL[name], odd_dir)
    assert expected.num_rows > 0
    assert_same_table(results["odd, reversed", name].result(), expected)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_result_does_not_depend_on_row_order_or_session(results, name):
    expected = results["odd", name].result()
    assert expected.num_rows > 0
    assert_same_table(results["odd, reversed", name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(results, empty_dir, name):
    result = results["empty", name].result()
    if name in EQUIVALENT_SQL:
        assert_same_table(result, run_sql(EQUIVALENT_SQL[name], empty_dir))
    else:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
