"""K-means segmentation of customers by weekly availability.

A few passes sample landmarks from all profiles, weighted by squared distance to the landmarks
already sampled (Bahmani et al., "Scalable K-Means++", 2012). The customers nearest to each landmark
are aggregated into one weighted point, giving a coreset on which restarts are cheap. Spark then
runs Lloyd's algorithm on all customers. The algorithm is the same at every data size. Sampling is
hash-based and sums use decimals, so the result does not depend on partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.cluster.skew import alias_columns
from visitplan.functions.days import DAY_IDS
from visitplan.functions.weights import AVAILABLE_COLUMNS, day_counts, week_totals

_SHARES = [f"share_{day}" for day in DAY_IDS]
_DRAWING_PASSES = 3
_LANDMARKS_PER_SEGMENT = 16
_RESTARTS = 100
_TRIES_PER_CENTRE = 4
_MAX_PASSES = 100
# Convergence threshold: stop once at most this fraction of customers would change segment.
_UNSETTLED_SHARE = 0.005


def segment_customers(df: DataFrame, num_segments: int = 8) -> DataFrame:
    """Return each customer's ``segment`` and the ``distance`` of its profile from the segment mean.

    A profile is the customer's six day counts, normalised to sum to 1. Fewer segments than
    requested are returned only if there are too few distinct profiles.
    """
    if num_segments < 1:
        raise ValueError("At least one segment is needed")
    counts = df.groupBy("customerid").agg(
        F.count("*").alias("offers"), *alias_columns(day_counts())
    )
    shares = [
        f"{count} / total AS {share}"
        for count, share in zip(AVAILABLE_COLUMNS, _SHARES)
    ]
    with_totals = counts.withColumns(week_totals())
    profiles = materialize(with_totals.selectExpr("customerid", "offers", *shares))

    if profiles.isEmpty():
        return profiles.selectExpr(
            "customerid", "offers", "1 AS segment", "0D AS distance"
        )
    coreset = _summary(profiles, _LANDMARKS_PER_SEGMENT * num_segments)
    centroids, means = _refine_centroids(
        profiles,
        _initialize_centroids(coreset[:, 1:], coreset[:, 0], num_segments),
        num_segments,
    )
    distance = F.sqrt(F.element_at(_squared_distances(means), F.col("segment"))).alias(
        "distance"
    )
    labelled = profiles.withColumn("segment", _nearest_centroid(centroids))
    return labelled.select("customerid", "offers", "segment", distance)


def _count_and_mean() -> Column:
    """Aggregate profiles into an array of the customer count followed by the six mean shares."""
    means = (f"double(avg(CAST({share} AS DECIMAL(26, 20))))" for share in _SHARES)
    return F.expr(f"array(count(*), {', '.join(means)}) AS summary")


def _summary(profiles: DataFrame, per_pass: int) -> np.ndarray:
    """Sample landmarks and return the `_count_and_mean` of the customers nearest to each."""
    profile_counts = profiles.groupBy(*_SHARES).count()
    landmarks = np.empty((0, len(_SHARES)))
    for pass_index in range(_DRAWING_PASSES):
        sq_dist = _nearest_landmark(landmarks)["gap"] if pass_index else F.lit(1.0)
        uniform = (
            F.pmod(F.xxhash64(F.lit(pass_index), *_SHARES), F.lit(2**52)) + 0.5
        ) / 2**52
        weighted = profile_counts.withColumn(
            "odds", F.col("count") * sq_dist / -F.log(uniform)
        )
        sampled = (
            weighted.orderBy(F.desc("odds"), *_SHARES)
            .limit(per_pass)
            .select(*_SHARES)
            .collect()
        )
        landmarks = np.unique(np.vstack([landmarks, sampled]), axis=0)
    coreset = (
        profiles.groupBy(_nearest_landmark(landmarks)["number"])
        .agg(_count_and_mean())
        .collect()
    )
    return np.array(sorted(row.summary for row in coreset))


def _nearest_landmark(landmarks: np.ndarray) -> Column:
    """Return the index (``number``) and squared distance (``gap``) of the nearest landmark."""

    def find_nearest(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().reshape(-1, landmarks.shape[1])
        indices = np.zeros(len(points), np.int64)
        min_sq_dists = np.full(len(points), np.inf)
        for index, landmark in enumerate(landmarks):
            sq_dists = np.square(points - landmark).sum(axis=1)
            indices[sq_dists < min_sq_dists] = index
            min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        return pa.StructArray.from_arrays([indices, min_sq_dists], ["number", "gap"])

    return F.arrow_udf(find_nearest, "struct<number: bigint, gap: double>")(
        F.array(*_SHARES)
    )


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, num_segments: int
) -> np.ndarray:
    """Return the best centroids from several weighted, greedy k-means++ runs on the coreset."""
    rng = np.random.default_rng(0)
    k = min(num_segments, len(points))
    runs = [_run_kmeans(points, weights, k, rng) for _ in range(_RESTARTS)]
    return min(runs, key=lambda run: run[0])[1]


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means once and return the weighted sum of squared distances and the centroids."""
    seed_indices = []
    min_sq_dists = np.full(len(points), 2.0)
    for _ in range(num_segments):
        candidates = rng.choice(
            len(points),
            _TRIES_PER_CENTRE,
            p=weights * min_sq_dists / (weights @ min_sq_dists),
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists, ((points - points[candidates, None]) ** 2).sum(axis=2)
        )
        best = (candidate_sq_dists @ weights).argmin()
        seed_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
    centroids, labels = points[seed_indices], None
    for _ in range(_MAX_PASSES):
        prev_labels = labels
        labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(1)
        if np.array_equal(prev_labels, labels):
            break
        member_weights = (labels == np.arange(num_segments)[:, None]) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ points, sizes, out=centroids, where=sizes > 0
        )
    return weights @ ((points - centroids[labels]) ** 2).sum(axis=1), centroids


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, ...]:
    """Run Lloyd's algorithm in Spark and return the centroids and the means of their segments."""
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        segment = _nearest_centroid(centroids).alias("segment")
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else segment != _nearest_centroid(prev_centroids)
        )
        stats = profiles.groupBy(segment).agg(
            _count_and_mean(), F.count_if(is_reassigned).alias("moved")
        )
        stats = sorted(stats.collect())
        summary = np.array([row.summary for row in stats])
        if sum(row.moved for row in stats) <= _UNSETTLED_SHARE * summary[:, 0].sum():
            return prev_centroids, centroids
        means = summary[:, 1:]
        new_centroid = (
            _find_farthest_profile(profiles, centroids)
            if len(means) < num_segments
            else None
        )
        # Segment ids are comparable across iterations only if no segment was added or dropped.
        prev_centroids = (
            centroids if new_centroid is None and len(means) == len(centroids) else None
        )
        centroids = means if new_centroid is None else np.vstack([means, new_centroid])
    raise RuntimeError(f"The segments did not settle in {_MAX_PASSES} passes")


def _find_farthest_profile(
    profiles: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the profile farthest from its centroid, to seed a missing segment.

    Only segments with more than one distinct profile are considered.
    """
    profile = F.array(*_SHARES).alias("profile")
    outlier = F.struct(F.array_min(_squared_distances(centroids)), profile)
    segment_outliers = profiles.groupBy(_nearest_centroid(centroids)).agg(
        F.when(F.min(profile) != F.max(profile), F.max(outlier)).alias("outlier")
    )
    return segment_outliers.agg(F.max("outlier")["profile"]).first()[0]


def _squared_distances(centroids: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({share} - {coord!r}D, 2)" for share, coord in zip(_SHARES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    sq_dists = _squared_distances(centroids)
    return F.array_position(sq_dists, F.array_min(sq_dists)).cast("int")
