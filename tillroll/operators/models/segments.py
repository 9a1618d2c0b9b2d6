"""Basket segmentation: k-means clustering on each receipt's product family shares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import DataCheckError
from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.literals import array_literal
from tillroll.functions.products import product_family
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tillroll.validation import require_positive_int

MAX_ITERATIONS = 100
MAX_ATTEMPTS = 10
# A fit is accepted if at most this fraction of baskets is closer to another segment's centroid.
MAX_MISASSIGNED_FRACTION = 0.01


@dataclass(frozen=True)
class Segments:
    """`baskets` has each receipt's segment; `profiles` has each segment's mean share of each family."""

    baskets: DataFrame
    profiles: DataFrame


def segment_baskets(lines: DataFrame, k: int = 8, seed: int = 1) -> Segments:
    """Cluster receipts into `k` non-empty segments, or one per distinct profile if there are fewer.

    A receipt's profile is the share of its distinct products in each family. Most profiles are duplicates,
    so k-means runs on the distinct ones, weighted by receipt count, which gives an equivalent fit.
    """
    require_positive_int("k", k)
    baskets = materialize(_compute_family_shares(lines))
    profiles, n_profiles = materialize_with_count(
        baskets.groupBy("mix").agg(F.count("*").alias("n_baskets"))
    )
    assignments = _fit_kmeans(profiles, min(k, n_profiles), seed)
    segmented = baskets.join(broadcast_if_small(assignments), "mix").select(
        "receipt_id", "n_products", "segment", "distance"
    )
    return Segments(segmented, _compute_mean_profiles(assignments))


def _compute_family_shares(lines: DataFrame) -> DataFrame:
    """Return each receipt's `n_products` and its profile (`mix`), a sorted array of (family, share) structs."""
    return (
        lines.filter("receipt_id IS NOT NULL")
        .groupBy("receipt_id", product_family(F.col("product_id")).alias("family"))
        .agg(F.count_distinct("product_id").alias("n"))
        .groupBy("receipt_id")
        .agg(
            F.sum("n").cast("int").alias("n_products"),
            F.sort_array(F.collect_list(F.struct("family", "n"))).alias("counts"),
        )
        .selectExpr(
            "receipt_id",
            "n_products",
            "transform(counts, c -> struct(c.family AS family, c.n / n_products AS share)) AS mix",
        )
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add a `features` vector of shares over the observed families, and a sample `weight`."""
    # Prefix the family because MLlib rejects empty category names.
    family_shares = profiles.select("mix", "n_baskets", F.inline("mix")).withColumn(
        "family", F.expr("'_' || family")
    )
    indexer = StringIndexer(
        inputCol="family",
        outputCol="number",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    encoder = Pipeline(
        stages=[indexer, OneHotEncoder(inputCol="number", outputCol="unit")]
    ).fit(family_shares)
    return (
        encoder.transform(family_shares)
        .groupBy("mix", "n_baskets")
        .agg(Summarizer.sum(F.col("unit"), F.col("share")).alias("features"))
        .withColumn("weight", F.expr("double(n_baskets)"))
    )


def _fit_kmeans(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means and return each profile with its `segment` and `distance` to that segment's centroid.

    The fit is retried if it produces an empty cluster or fails to converge.
    """
    if k < 2:
        return profiles.selectExpr("mix", "n_baskets", "0 AS segment", "0D AS distance")
    training = materialize(_with_features(profiles))
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=MAX_ITERATIONS,
            weightCol="weight",
        )
        predictions = (
            kmeans.fit(training)
            .transform(training)
            .withColumnRenamed("prediction", "segment")
        )
        centroids = dict(
            predictions.groupBy("segment")
            .agg(Summarizer.mean(F.col("features"), F.col("weight")))
            .collect()
        )
        if len(centroids) < k:
            continue
        assignments, metrics = materialize_with_metrics(
            _with_distances(
                predictions,
                [centroids[segment].toArray().tolist() for segment in range(k)],
            ),
            misplaced=F.expr(
                "sum(if(distance > nearest + 1e-12, n_baskets, 0)) / sum(n_baskets)"
            ),
        )
        if metrics["misplaced"] <= MAX_MISASSIGNED_FRACTION:
            return assignments
    raise DataCheckError(
        f"k-means did not settle on {k} non-empty segments in {MAX_ATTEMPTS} attempts"
    )


def _with_distances(predictions: DataFrame, centroids: list[list[float]]) -> DataFrame:
    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("shares", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    distances = F.transform(array_literal(centroids, "array<double>"), distance_to)
    shares = predictions.withColumn(
        "shares", evaluate_once(vector_to_array(F.col("features")))
    )
    return shares.withColumn("distances", distances).selectExpr(
        "mix",
        "n_baskets",
        "segment",
        "distances[segment] AS distance",
        "array_min(distances) AS nearest",
    )


def _compute_mean_profiles(assignments: DataFrame) -> DataFrame:
    segment_sizes = assignments.groupBy("segment").agg(
        F.sum("n_baskets").alias("n_baskets")
    )
    return (
        assignments.select("segment", "n_baskets", F.inline("mix"))
        .groupBy("segment", "family")
        .agg(F.sum(F.col("share") * F.col("n_baskets")).alias("total_share"))
        .join(segment_sizes, "segment")
        .selectExpr(
            "segment", "n_baskets", "family", "total_share / n_baskets AS mean_share"
        )
    )
