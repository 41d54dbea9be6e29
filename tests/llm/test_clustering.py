"""Clusters of vectors against a plain computation in whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.llm import clustering, queries


def _plain(rows, k, rounds):
    """The same clusters with one vector at a time and Python's own integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]

    def digest(row):
        return hashlib.sha256(f"2:{row[0]}".encode()).hexdigest()

    centroids = [v for _, v in sorted(kept, key=digest)[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            members = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    inertia = {j: sum(d for d, cluster in found if cluster == j) for _, j in found}
    return sorted((i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
                  for (i, _), (d, j) in zip(kept, found))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with unusable ones, ties and repeated values."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    found = [(i, [float(np.float32(x + rng.gauss(0, 0.2))) for x in rng.choice(centres)]) for i in range(300)]
    same = found[7][1]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("inf")] + [0.5] * 63,
           [0.0] * 64, [-1.0] * 64, [31.5] * 64, *[same] * 40]
    return found + [(1000 + i, v) for i, v in enumerate(odd)]


def test_clusters_equal_a_plain_computation(spark, rows, tmp_path):
    # "cluster" and "planes" clash with names that the operator uses itself.
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, planes string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.vector_clusters(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == _plain(rows, 40, 5)


@pytest.mark.parametrize("few", [0, 3])
def test_fewer_vectors_than_centroids(spark, rows, few):
    table = spark.createDataFrame(rows[:few], "vec_id long, embedding array<float>")
    found = clustering.cluster(table, 40, 5, 256, lambda key: F.sha2(F.concat(F.lit("2:"), key.cast("string")), 256))
    assert sorted(map(tuple, found.collect())) == _plain(rows[:few], 40, 5)


def test_distances_are_exact_for_large_components():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2 ** 27, 2 ** 27, (50, 64))
    packed = clustering.planes_of(vectors, 29)
    assert (clustering.numbers_of(packed) == vectors).all()
    wanted = [[sum((int(a) - int(b)) ** 2 for a, b in zip(v, c)) for c in vectors[:4]] for v in vectors]
    assert clustering.squared_distances(packed, packed[:4]).tolist() == wanted


def test_too_large_components_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="too large"):
        clustering.cluster(table, 2, 1, 256, lambda key: key)
