"""Scaling, components and clusters against NumPy and their defining laws."""

import os

import numpy as np
import pytest

from daybook.operators import features as FT
from daybook.plans import taste
from daybook.plans.listening import MOOD_FEATURES


def test_standardize_small(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaled, _ = FT.standardize(df, ["a", "b"])
    assert sorted(tuple(r) for r in scaled.collect()) == [(-1.0, 0.0), (1.0, 0.0)]


@pytest.fixture(scope="module")
def scaled(spark, data_root):
    return taste.standardize_features(spark, os.path.join(data_root, "sf0.01")).toPandas()


def test_standardize_moments(scaled):
    x = scaled[MOOD_FEATURES].to_numpy()
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(x.std(axis=0), 1, atol=1e-9)


def test_pca_matches_numpy(spark, data_root, scaled):
    tables = os.path.join(data_root, "sf0.01")
    x = scaled[MOOD_FEATURES].to_numpy()
    cov = np.cov(x, rowvar=False, bias=True)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    var = taste.pca_variance(spark, tables).orderBy("component").toPandas()
    assert np.allclose(var.ratio, values / values.sum(), atol=1e-9)
    assert np.isclose(var.cumulative.iloc[-1], 1.0)
    assert (np.diff(var.ratio) <= 1e-12).all()
    proj = taste.pca_project(spark, tables).toPandas()
    assert np.allclose(proj[["pca1", "pca2"]].mean(), 0, atol=1e-9)
    assert np.allclose(proj[["pca1", "pca2"]].var(ddof=0), values[:2], rtol=1e-6)


def test_kmeans_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scaled = taste.standardize_features(spark, tables)
    model = FT.fit_kmeans(scaled, MOOD_FEATURES, 4, 42)
    pdf = scaled.withColumn("cluster", model.label()).toPandas()
    x = pdf[MOOD_FEATURES].to_numpy()
    centres = np.array(model.centres)
    assert sorted(map(tuple, centres)) == list(map(tuple, centres))
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == pdf.cluster.to_numpy()).all()
    for c in range(4):
        members = x[pdf.cluster.to_numpy() == c]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), centres[c], atol=1e-6)


def test_profiles_pick_first_on_ties(spark):
    df = spark.createDataFrame([(0, 1.0, 1.0, 0.5), (0, 1.0, 1.0, 0.5)], "cluster int, a double, b double, c double")
    row = FT.profiles(df, ["a", "b", "c"]).first()
    assert row.n == 2 and row.top_feature == "a"


def test_kmeans_goes_on_to_the_fixed_point(spark):
    import numpy as np
    points = np.random.default_rng(3).normal(size=(400, 2)).round(3)
    frame = spark.createDataFrame(points.tolist(), "x double, y double")
    clusters = FT.fit_kmeans(frame, ["x", "y"], k=4, max_iter=1)
    nearest = np.linalg.norm(points[:, None] - np.array(clusters.centres), axis=2).argmin(1)
    for label, centre in enumerate(clusters.centres):
        assert np.allclose(points[nearest == label].mean(0), centre, atol=1e-8)
