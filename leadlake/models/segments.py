"""Segment leads by k-means clustering on log-transformed engagement counts.

Counts are small integers, so many leads share the same feature vector. Fitting on the distinct
vectors, weighted by lead count, gives the same centroids as fitting on all leads.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count_distinct,
    expr,
    lit,
    log1p,
)

from leadlake.functions.frames import create_literal_df
from leadlake.models.settling import warn_if_not_converged
from leadlake.operators.cleaning import trim_and_drop_missing
from leadlake.session import checkpoint_reliably, run_concurrently
from leadlake.sources.tables import Table, TableSpec

COUNT_COLUMNS = ("touch_count", "message_count", "booking_count")
SEGMENT_CENTRES = TableSpec(
    "models.segment_centres",
    "segment int, log_touches double, log_messages double, log_bookings double",
)

# A single run often converges to a poor local optimum, so keep the best of several.
NUM_RESTARTS = 6
MAX_ITERATIONS = 300


def compute_engagement(
    leads: DataFrame, messages: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Count the distinct touch timestamps, message ids and booking ids per lead."""

    def count_distinct_per_lead(df: DataFrame, column: str, alias: str) -> DataFrame:
        return (
            trim_and_drop_missing(df, "lead_id")
            .groupBy("lead_id")
            .agg(count_distinct(column).alias(alias))
        )

    return (
        count_distinct_per_lead(leads, "created_at", "touch_count")
        .join(
            count_distinct_per_lead(messages, "msg_id", "message_count"),
            "lead_id",
            "left",
        )
        .join(
            count_distinct_per_lead(appointments, "booking_id", "booking_count"),
            "lead_id",
            "left",
        )
        .fillna(0)
    )


def fit(counts: DataFrame, model: Table, segments: int = 5) -> None:
    """Fit and save centroids, least engaged first. Few distinct points may give fewer segments."""
    features = array_to_vector(array(*map(log1p, COUNT_COLUMNS))).alias("features")
    points = checkpoint_reliably(
        counts.groupBy(*COUNT_COLUMNS)
        .count()
        .orderBy(*COUNT_COLUMNS)
        .select(features, "count")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, weightCol="count", maxIter=MAX_ITERATIONS, seed=seed
        ).fit(points)

    centroids = []
    if not points.isEmpty():
        candidates = run_concurrently(
            counts.sparkSession, fit_kmeans, range(NUM_RESTARTS)
        )
        best_model = min(
            candidates, key=lambda candidate: candidate.summary.trainingCost
        )
        warn_if_not_converged(
            "the segmentation", best_model.summary.numIter, MAX_ITERATIONS
        )
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    rows = [
        [segment, *centroid]
        for segment, centroid in enumerate(sorted(centroids, key=sum))
    ]
    model.overwrite(create_literal_df(counts.sparkSession, rows, model.spec.schema))


def assign_segments(counts: DataFrame, model: Table) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid."""
    centroids = [centroid for _, *centroid in sorted(model.require().collect())]
    return counts.withColumn("segment", _nearest_centre(centroids))


def segment_leads(
    leads: DataFrame, messages: DataFrame, appointments: DataFrame, model: Table
) -> DataFrame:
    """Fit and save the centroids, then return each lead's engagement counts and ``segment``."""
    counts = checkpoint_reliably(compute_engagement(leads, messages, appointments))
    fit(counts, model)
    return assign_segments(counts, model)


def _nearest_centre(centroids: list) -> Column:
    if not centroids:
        return lit(None).cast("int")
    distance_exprs = (
        " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(COUNT_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    squared_distances = expr(f"array({', '.join(distance_exprs)})")
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
