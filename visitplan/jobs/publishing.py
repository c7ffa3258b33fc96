"""Visit lists for field staff, published as CSV partitioned by day and district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.skew import split_by_skew
from visitplan.operators.accounts import UNKNOWN
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY
from visitplan.operators.fitness import with_day_name, with_day_id
from visitplan.sources.delivery import LOSSLESS_CSV_OPTIONS
from visitplan.sources.versions import VersionStore

_LIST_SCHEMA = (
    "customerid bigint, product string, account_name string, territory_id bigint, "
    "district_name string, day string, district string"
)
# Some file systems reject accents or long names, so sanitise such names and add a hash suffix.
_DISTRICT_PARTITION_SQL = r"""
    if(district_name RLIKE r'^[A-Za-z0-9 -]{1,80}\z', district_name,
       concat(regexp_replace(left(district_name, 80), '[^A-Za-z0-9 -]', '_'), '~',
              left(md5(district_name), 8)))"""


def publish_visit_lists(
    schedule: DataFrame, accounts: DataFrame, output_path: str
) -> DataFrame:
    """Publish a schedule with day names, and return visit and offer counts from the written files.

    The new version contains the visit lists in ``lists``, and in ``unpublished`` the schedule rows
    that lack a customer, a product or a recognised day.
    """
    spark = schedule.sparkSession
    rows = with_day_id(schedule)
    is_publishable = F.expr(f"{HAS_PAIR_KEY} AND day_id IS NOT NULL")
    offers = split_by_skew(
        rows.filter(is_publishable).select(*PAIR_KEY, "day_id"), "customerid"
    )
    enriched = with_day_name(offers.distinct().join(accounts, "left").union())
    district = F.expr(f"nvl(nullif(district, ''), '{UNKNOWN}') AS district_name")
    list_rows = enriched.select(
        *PAIR_KEY, "account_name", "territory_id", district, "day"
    )
    if offers.tasks:
        # Range partitioning limits the rows each task sorts and its files (one per directory).
        list_rows = list_rows.repartitionByRange(
            offers.tasks, "day", "district_name", *PAIR_KEY
        )
    lists = list_rows.withColumn("district", F.expr(_DISTRICT_PARTITION_SQL))
    with VersionStore(spark, output_path).write() as version_dir:
        lists.write.partitionBy("day", "district").options(**LOSSLESS_CSV_OPTIONS).csv(
            f"{version_dir}/lists"
        )
        rows.filter(~is_publishable).drop("day_id").write.parquet(
            f"{version_dir}/unpublished"
        )
    return (
        read_visit_lists(spark, output_path)
        .groupBy("day", F.col("district_name").alias("district"))
        .agg(
            F.count_distinct("customerid").alias("visits"), F.count("*").alias("offers")
        )
    )


def read_visit_lists(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest published visit lists."""
    version_dir = VersionStore(spark, output_path).latest()
    return (
        spark.read.schema(_LIST_SCHEMA)
        .options(**LOSSLESS_CSV_OPTIONS)
        .csv(f"{version_dir}/lists")
    )
