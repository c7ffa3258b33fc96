"""Connected components by randomised contraction.

Each node merges into the lowest-ranked of itself and its neighbours under a random ordering. This
removes a constant fraction of the nodes per iteration, even on long chains (Bögeholz, Brand and
Todor, "In-database Connected Component Analysis", 2020). Each iteration is materialized to
truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.llm.joins import SideTable

# With a fixed ordering, a star graph of any size contracts in two iterations.
_STEPS_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a representative node, ``component``."""
    endpoints = F.explode(F.array("a", "b")).alias("node")
    labels = edges.select(endpoints).distinct().withColumn("component", F.col("node"))
    step = 0
    while (remaining_edges := SideTable(_normalize_edges(edges))).size:
        seed = F.lit(step // _STEPS_PER_ORDER)
        ranked = [
            F.struct(F.xxhash64(endpoint, seed), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        ]
        edge_minima = remaining_edges.rows.select(
            endpoints, F.least(*ranked).alias("first")
        )
        representatives = SideTable(
            edge_minima.groupBy("node").agg(F.min("first")["node"].alias("leader"))
        )
        edges = _relabel_nodes(
            _relabel_nodes(remaining_edges.rows, "a", representatives),
            "b",
            representatives,
        )
        labels = _relabel_nodes(labels, "component", representatives)
        step += 1
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, representatives: SideTable) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    keyed = df.select(F.struct("*").alias("row"), F.col(column).alias("node"))
    joined = representatives.attach(keyed, "node", "left")
    relabelled = joined.select(
        F.col("row").withField(column, F.coalesce("leader", "node")).alias("row")
    )
    return (
        relabelled.select("row.*")
        if representatives.is_small
        else materialize(relabelled.select("row.*"))
    )
