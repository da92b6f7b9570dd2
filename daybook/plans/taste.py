"""Listening analysis: how saved tracks sound, scaled, projected and clustered."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.operators import features as FT
from daybook.operators.nearest import nearest
from daybook.operators.skew import skew_split_join
from daybook.plans.listening import MOOD_FEATURES, saved_joined_features
from daybook.session import run_folder
from daybook.tables import read_table


def saved_feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every saved-track row joined with its audio features, keyed by URI."""
    j = saved_joined_features(read_table(spark, tables, "saved_tracks"),
                              read_table(spark, tables, "audio_features"))
    return j.select(F.col("track_uri").alias("uri"), *MOOD_FEATURES)


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Z-scores of the seven mood features over the saved-track feature set."""
    scaled, _ = FT.standardize(saved_feature_rows(spark, tables), MOOD_FEATURES, keep=["uri"])
    return scaled


def _scaled_table(spark: SparkSession, tables: str, run: str) -> DataFrame:
    """Scaled rows written once so every later step reads the same rows."""
    path = f"{run}/scaled"
    standardize_features(spark, tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pca_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Share of variance per principal component and the running sum."""
    scaled = standardize_features(spark, tables)
    return FT.variance_table(spark, FT.fit_components(scaled, MOOD_FEATURES))


def pca_project(spark: SparkSession, tables: str, k: int = 2) -> DataFrame:
    """Scores on the first two components per scaled row."""
    scaled = _scaled_table(spark, tables, run_folder(spark, "pca"))
    comps = FT.fit_components(scaled, MOOD_FEATURES)
    return scaled.select("uri", *comps.scores(k))


def kmeans_clusters(spark: SparkSession, tables: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Four k-means clusters on the scaled features."""
    scaled = _scaled_table(spark, tables, run_folder(spark, "kmeans"))
    model = FT.fit_kmeans(scaled, MOOD_FEATURES, k, seed)
    return scaled.select("uri", model.label().alias("cluster"))


def cluster_profiles(spark: SparkSession, tables: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Mean scaled feature per cluster and the dominant feature."""
    scaled = _scaled_table(spark, tables, run_folder(spark, "profiles"))
    model = FT.fit_kmeans(scaled, MOOD_FEATURES, k, seed)
    clustered = scaled.withColumn("cluster", model.label())
    return FT.profiles(clustered, MOOD_FEATURES).select(
        "cluster", "n", *MOOD_FEATURES, "top_feature")


def listening_clusters(spark: SparkSession, tables: str, k: int = 4, seed: int = 42,
                       run: str | None = None) -> DataFrame:
    """The whole analysis: scale, project, cluster and profile; writes the
    variance table, the profile table and the fitted parameters under ``run``."""
    run = run or run_folder(spark, "listening_clusters")
    rows = saved_feature_rows(spark, tables)
    scaled, scaler = FT.standardize(rows, MOOD_FEATURES, keep=["uri"])
    scaled.write.mode("overwrite").parquet(f"{run}/scaled")
    scaled = spark.read.parquet(f"{run}/scaled")
    comps = FT.fit_components(scaled, MOOD_FEATURES)
    FT.variance_table(spark, comps).write.mode("overwrite").parquet(f"{run}/explained_variance")
    model = FT.fit_kmeans(scaled, MOOD_FEATURES, k, seed)
    scored = scaled.select("uri", *MOOD_FEATURES, *comps.scores(2), model.label().alias("cluster"))
    scored.write.mode("overwrite").parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    FT.profiles(scored, MOOD_FEATURES).write.mode("overwrite").parquet(f"{run}/cluster_profiles")
    params = {"features": MOOD_FEATURES, "means": scaler.means, "stds": scaler.stds,
              "components": comps.vectors.tolist(), "variances": comps.variances.tolist(),
              "centres": model.centres}
    spark.createDataFrame([(json.dumps(params),)], "model string").write.mode("overwrite") \
        .text(f"{run}/model")
    return scored.select("uri", "pca1", "pca2", "cluster")


def track_sounds(features: DataFrame) -> DataFrame:
    """``point, at``: each track's URI and its scaled features, averaged over its different rows."""
    means = features.distinct().groupBy("uri").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in MOOD_FEATURES])
    scaled, _ = FT.standardize(means.dropna(), MOOD_FEATURES, keep=["uri"])
    return scaled.select(F.col("uri").alias("point"), F.array(*MOOD_FEATURES).alias("at"))


def recommend(plays: DataFrame, saved: DataFrame, features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tracks that sound most like what a user saved and that they have neither saved nor played."""
    path = f"{run_folder(features.sparkSession, 'recommend')}/sounds"
    track_sounds(features).write.parquet(path)
    sounds = features.sparkSession.read.parquet(path)
    pairs = lambda rows: rows.select(F.col("user_id").alias("query"), F.col("track_uri").alias("point")).dropna()
    tastes = (skew_split_join(pairs(saved).distinct(), sounds, ["point"], detect_on=pairs(saved))
              .groupBy("query").agg(*[F.avg(F.col("at")[i]).alias(c) for i, c in enumerate(MOOD_FEATURES)])
              .select("query", F.array(*MOOD_FEATURES).alias("at")))
    known = pairs(saved).union(pairs(plays)).distinct().join(sounds.select("point"), "point", "left_semi")
    return nearest(tastes, sounds, len(MOOD_FEATURES), k, known).select(
        F.col("query").alias("user_id"), "rank", F.col("point").alias("uri"), "distance")


def track_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    return recommend(*[read_table(spark, tables, name) for name in ("plays", "saved_tracks", "audio_features")])
