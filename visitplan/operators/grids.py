"""Weekly grids: one row per customer and one cell per day, listing that day's products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, split_by_skew
from visitplan.functions.days import DAY_COLUMNS, DAY_IDS, explode_by_day
from visitplan.operators.audit import audit_schedule
from visitplan.operators.fitness import attach_fitness

SEPARATOR = ", "
EMPTY_CELL = "-"
PAGE_SIZE = 1_000


def weekly_grid_pages(assigned: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split the grid into pages of at most ``page_size`` products per day, numbered from 1.

    Row size is bounded, so use this form when customers can be arbitrarily large.
    """
    return _pivot_cells(
        _paginate_cells(assigned, page_size), "customerid", "page"
    ).drop("fitness")


def weekly_grid(assigned: DataFrame) -> DataFrame:
    """Pivot each customer's week into one row, with lexicographically sorted products and fitness.

    Products are sorted and concatenated per page across tasks, and only then are the pages merged
    into a cell. The cell itself is still one value, which Spark limits to 2 GB.
    """
    merged_cell = F.array_join(
        F.expr("sort_array(collect_list(struct(page, cell))).cell"), SEPARATOR
    )

    def merge_pages(cells: DataFrame) -> DataFrame:
        return cells.groupBy("customerid", "day_id").agg(
            merged_cell.alias("cell"), F.sum("offers").alias("offers")
        )

    return _pivot_cells(
        _paginate_cells(assigned, PAGE_SIZE).map(merge_pages), "customerid"
    )


def _paginate_cells(assigned: DataFrame, page_size: int) -> Split:
    offers = assigned.filter("product IS NOT NULL").select(
        "customerid", "product", "day_id"
    )
    ranked = (
        split_by_skew(offers, "customerid")
        .colocate()
        .with_rank(["product"], ["day_id"])
    )
    page = F.expr(f"rank div {page_size} + 1 AS page")
    cell = F.array_join(F.sort_array(F.collect_list("product")), SEPARATOR)
    return ranked.map(
        lambda df: df.groupBy("customerid", "day_id", page).agg(
            cell.alias("cell"), F.count("*").alias("offers")
        )
    )


def _pivot_cells(cells: Split, *keys: str) -> DataFrame:
    def build_day_column(day: int, name: str) -> Column:
        return F.expr(
            f"nvl(max(cell) FILTER (WHERE day_id = {day}), '{EMPTY_CELL}') AS {name}"
        )

    aggregates = [
        *map(build_day_column, DAY_IDS, DAY_COLUMNS),
        F.expr("int(max(offers)) AS fitness"),
    ]
    return cells.map(lambda df: df.groupBy(*keys).agg(*aggregates)).union()


def parse_grid_entries(grids: DataFrame) -> DataFrame:
    """Parse manually entered grids into assigned rows. Split on commas; drop blanks and dashes."""
    cells = grids.filter("customerid IS NOT NULL").select(
        "customerid", explode_by_day(DAY_COLUMNS, "cell")
    )
    tokens = cells.selectExpr(
        "customerid", "explode(split(cell, ',')) AS piece", "day_id"
    )
    entries = tokens.selectExpr("customerid", "trim(piece) AS product", "day_id")
    return entries.filter(~F.col("product").isin("", EMPTY_CELL))


def audit_grids(grids: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Run `audit_schedule` on manually entered grids. Customers without a grid are not audited."""
    customers = grids.select("customerid").distinct()
    grid_eligibility = (
        split_by_skew(eligibility, "customerid").join(customers, "left_semi").union()
    )
    return audit_schedule(parse_grid_entries(grids), grid_eligibility)


def grids_to_schedule(grids: DataFrame) -> DataFrame:
    """Convert manually entered grids to the final schedule schema for scoring and auditing."""
    return attach_fitness(parse_grid_entries(grids))
