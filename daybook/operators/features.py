"""Feature analysis: z-scores, principal components and k-means.

The heavy passes are distributed aggregates: one pass for means and
deviations, one for the covariance matrix, and MLlib's k-means. Only model
parameters (a few numbers per feature) reach the driver; projections and
scaling are applied back as column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from daybook.shipping import ship_by_value

ship_by_value(__name__)


@dataclass
class Scaler:
    features: list[str]
    means: list[float]
    stds: list[float]

    def columns(self) -> list[Column]:
        out = []
        for c, m, s in zip(self.features, self.means, self.stds):
            x = F.col(c).cast("double")
            out.append((F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s)).alias(c))
        return out


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Means and population deviations of each feature in one pass."""
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = [row[f"m_{c}"] or 0.0 for c in features]
    stds = [row[f"s_{c}"] or 0.0 for c in features]
    return Scaler(list(features), means, stds)


def standardize(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, Scaler]:
    """Z-scores with the population deviation; a constant column becomes 0."""
    scaler = fit_scaler(df, features)
    return df.select(*keep, *scaler.columns()), scaler


@dataclass
class Components:
    features: list[str]
    means: list[float]
    vectors: np.ndarray      # one row per component, in decreasing variance
    variances: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        total = self.variances.sum()
        return self.variances / total if total > 0 else np.zeros_like(self.variances)

    def scores(self, k: int = 2, prefix: str = "pca") -> list[Column]:
        out = []
        for i in range(k):
            expr = None
            for c, m, w in zip(self.features, self.means, self.vectors[i]):
                term = (F.col(c).cast("double") - F.lit(m)) * F.lit(float(w))
                expr = term if expr is None else expr + term
            out.append(expr.alias(f"{prefix}{i + 1}"))
        return out


def fit_components(df: DataFrame, features: Sequence[str]) -> Components:
    """Principal components of the centred matrix from a distributed covariance.

    Each component is signed so that its largest-magnitude loading is positive.
    """
    features = list(features)
    n = len(features)
    aggs = [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(features)]
    for i in range(n):
        for j in range(i, n):
            aggs.append(F.covar_pop(F.col(features[i]).cast("double"),
                                    F.col(features[j]).cast("double")).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order].T
    for r in range(n):
        if vectors[r][np.argmax(np.abs(vectors[r]))] < 0:
            vectors[r] = -vectors[r]
    means = [row[f"m{i}"] or 0.0 for i in range(n)]
    return Components(features, means, vectors, values)


def variance_table(spark, comps: Components) -> DataFrame:
    """One row per component with its share of variance and the running sum."""
    ratios = comps.ratios
    rows = [(i + 1, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, np.cumsum(ratios)))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> list[float] | None:
    """Intercept and coefficients of the linear function with the smallest sum of squared errors; None without rows.

    Every task reduces its rows to a triangular matrix with the same least-squares solution,
    and a second round reduces those of a few dozen groups, so the driver gets a bounded number of small rows. If
    features depend on each other, the solution with the smallest coefficients is taken.
    """
    width = len(features) + 2
    schema = "row array<double>, part int"

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((0, width))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, width)
            top = np.linalg.qr(np.concatenate([top, rows]), mode="r")
        part = TaskContext.get().partitionId() % 32
        yield pa.RecordBatch.from_arrays([pa.array(top.tolist(), pa.list_(pa.float64())), pa.array([part] * len(top), pa.int32())],
                                         names=["row", "part"])

    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in [*features, target]]]
    first = df.select(F.array(*columns).alias("row")).mapInArrow(reduce, schema)
    rows = first.repartition(32, "part").mapInArrow(reduce, schema).collect()
    if not rows:
        return None
    matrix = np.array([x["row"] for x in rows])
    size = np.linalg.norm(matrix[:, :-1], axis=0)
    size[size == 0] = 1
    solution = np.linalg.lstsq(matrix[:, :-1] / size, matrix[:, -1], rcond=1e-12)[0]
    return (solution / size).tolist()


@dataclass
class Clusters:
    features: list[str]
    centres: list[list[float]]       # in label order

    def label(self) -> Column:
        """Nearest centre (Euclidean) as a column expression."""
        dists = []
        for centre in self.centres:
            d = None
            for c, v in zip(self.features, centre):
                t = (F.col(c).cast("double") - F.lit(float(v))) ** 2
                d = t if d is None else d + t
            dists.append(d)
        best = F.lit(0)
        best_d = dists[0]
        for i in range(1, len(dists)):
            closer = dists[i] < best_d
            best = F.when(closer, F.lit(i)).otherwise(best)
            best_d = F.when(closer, dists[i]).otherwise(best_d)
        return best.cast("int")


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 42,
               max_iter: int = 200) -> Clusters:
    """k-means run to a fixed point: every centre is the mean of the rows nearest to it.

    MLlib finds the start and makes at most ``max_iter`` steps; further steps follow from its
    centres until they stay where they are. Clusters are numbered by their centres sorted
    ascending by coordinates in feature order.
    """
    from pyspark import StorageLevel
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = list(features)
    # Every step scans the rows; keep them (spilling to disk) for the fit only.
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(rows).select("_features")
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features").fit(vectors)
        centres = np.array(sorted(list(map(float, c)) for c in model.clusterCenters()))
        while True:
            clusters = Clusters(features, centres.tolist())
            means = rows.groupBy(clusters.label().alias("_label")).agg(*[F.avg(c).alias(c) for c in features]).collect()
            moved = centres.copy()
            for mean in means:
                moved[mean["_label"]] = [mean[c] for c in features]
            if np.allclose(moved, centres, rtol=0, atol=1e-9):
                break
            centres = moved
    finally:
        rows.unpersist()
    return Clusters(features, sorted(centres.tolist()))


def profiles(clustered: DataFrame, features: Sequence[str], cluster_col: str = "cluster") -> DataFrame:
    """Row count and mean of each feature per cluster, and the feature with the
    highest mean (the earliest listed on ties)."""
    features = list(features)
    agg = clustered.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in features])
    means = F.array(*[F.col(c) for c in features])
    names = F.array(*[F.lit(c) for c in features])
    top = F.element_at(names, F.array_position(means, F.array_max(means)).cast("int"))
    return agg.withColumn("top_feature", top)
