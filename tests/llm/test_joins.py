"""Test skewed many-to-many joins where one hot key accounts for a third of the rows."""

from pyspark.sql import functions as F

from tests.support import collect_multiset, settings, table
from visitplan.cluster.skew import HEAVY_ROWS_SETTING
from visitplan.llm.joins import SideTable, salt_join_keys

LOOKUP_SCHEMA = "seed bigint, item string"


def make_skewed_df(spark):
    return spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS seed", "id")


def test_side_table_join_matches_inner_join(spark, either_plan):
    skewed_df = make_skewed_df(spark).union(make_skewed_df(spark))
    lookup_df = table(
        spark, LOOKUP_SCHEMA, [(0, "a"), (0, "a"), (0, "b"), (1, "c"), (-1, "unmet")]
    )
    assert collect_multiset(
        SideTable(lookup_df).match(skewed_df, "seed")
    ) == collect_multiset(skewed_df.join(lookup_df, "seed"))
    assert SideTable(lookup_df).match(skewed_df.limit(0), "seed").isEmpty()


def test_salts_hot_key_and_replicates_only_its_lookup_rows(spark):
    lookup_df = table(spark, LOOKUP_SCHEMA, [(0, "a"), (0, "b"), (1, "c")])
    with settings(spark, {HEAVY_ROWS_SETTING: 200}):
        salted_df, replicated_df = salt_join_keys(
            make_skewed_df(spark), lookup_df, "seed"
        )
    assert collect_multiset(replicated_df.select("item")) == {
        ("a",): 10,
        ("b",): 10,
        ("c",): 1,
    }
    bucket_counts_df = (
        salted_df.join(replicated_df, ["seed", "salt"]).groupBy("seed", "salt").count()
    )
    max_bucket_rows, total_rows = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_bucket_rows < 300 and total_rows == 2_001
