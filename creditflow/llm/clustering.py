"""K-means clusters of vectors, exact in whole numbers, by counting bits.

Vectors become whole numbers, and each is stored as bit planes: plane ``b`` holds
bit ``b`` of all 64 components in one 64-bit word. A dot product is then a weighted
sum over pairs of planes: the bits that two planes share, counted in one step. With
the squared lengths it gives exact distances, so ties and rounding never depend on
how Spark deals the rows out.

The planes are written once, at a fraction of the size of the vectors, and every
round reads only them. A round sends at most one row of sums per centroid and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import prepare, staged

COMPONENTS = 64  # the bits of one word
# Distances between components of at most this size fit into 64 bits.
LARGEST = 2 ** 27
# Vectors compared at a time, so that the counts stay in the processor's cache.
BLOCK = 512


def planes_of(numbers: np.ndarray, n_planes: int) -> np.ndarray:
    """Bit planes (n, n_planes) of whole numbers (n, 64), in two's complement."""
    planes = np.empty((len(numbers), n_planes), np.uint64)
    for bit in range(n_planes):
        bits = ((numbers >> bit) & 1).astype(np.uint8)
        planes[:, bit] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def numbers_of(planes: np.ndarray) -> np.ndarray:
    """The whole numbers (n, 64) that ``planes`` (n, n_planes) hold."""
    numbers = np.zeros((len(planes), COMPONENTS), np.int64)
    for bit, weight in enumerate(_weights(planes.shape[1])):
        column = np.ascontiguousarray(planes[:, bit]).astype("<u8").view(np.uint8).reshape(-1, 8)
        numbers += weight * np.unpackbits(column, axis=1, bitorder="little").astype(np.int64)
    return numbers


def _weights(n_planes: int) -> list[int]:
    return [2 ** bit for bit in range(n_planes - 1)] + [-2 ** (n_planes - 1)]


def squared_distances(planes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (n, k) between vectors and ``centroids``, both as bit planes."""
    n_planes = planes.shape[1]
    dots = np.zeros((len(planes), len(centroids)), np.int64)
    lengths = np.zeros(len(planes), np.int64)
    for at, weight in enumerate(_weights(n_planes)):
        for other, other_weight in enumerate(_weights(n_planes)):
            shared = np.bitwise_count(planes[:, at, None] & centroids[None, :, other])
            dots += np.multiply(shared, weight * other_weight, dtype=np.int64)
            lengths += np.multiply(np.bitwise_count(planes[:, at] & planes[:, other]), weight * other_weight, dtype=np.int64)
    return lengths[:, None] - 2 * dots + (numbers_of(centroids) ** 2).sum(axis=1)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and its squared distance."""
    found = [squared_distances(planes[at:at + BLOCK], centroids) for at in range(0, len(planes), BLOCK)]
    distances = np.concatenate(found) if found else np.zeros((0, len(centroids)), np.int64)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _usable(vector: Column) -> Column:
    """Whether ``vector`` has 64 components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (F.size(vector) == COMPONENTS) & finite


def _stacked(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_planes(vectors: DataFrame, scale: float, key: str, vector: str) -> DataFrame:
    """``key`` and bit ``planes`` of ``floor(scale * x)`` for every usable vector, stored.

    A component beyond ``LARGEST`` is an error, since distances would no longer be exact.
    """
    usable = vectors.where(_usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
    largest = usable.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0] or 0.0
    if largest * scale >= LARGEST:
        raise ValueError(f"a component of {largest} times {scale} is too large for exact distances")
    n_planes = (int(largest * scale) + 1).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.floor(_stacked(batch["v"], COMPONENTS) * scale).astype(np.int64)
            planes = planes_of(numbers, n_planes).view(np.int64)
            starts = np.arange(0, planes.size + 1, n_planes, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.ListArray.from_arrays(starts, planes.ravel())], ["key", "planes"])

    key_type = usable.schema["key"].dataType.simpleString()
    return staged(usable.mapInArrow(pack, f"key {key_type}, planes array<bigint>"), "vector-planes")


def _new_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    k, n_planes = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64)
        for batch in batches:
            planes = _stacked(batch["planes"], n_planes).view(np.uint64)
            cluster, _ = nearest(planes, centroids)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(totals, cluster, numbers_of(planes))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": counts[used], "total": list(totals[used])}, pa.schema(
            [("cluster", pa.int64()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

    parts = packed.select("planes").mapInArrow(sums, "cluster bigint, n bigint, total array<bigint>")
    moved = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(COMPONENTS)]).alias("total"))
    numbers = numbers_of(centroids)
    for row in moved.collect():  # at most one row per centroid
        numbers[row["cluster"]] = np.array(row["total"], np.int64) // row["n"]
    return planes_of(numbers, n_planes)


def cluster(vectors: DataFrame, k: int, rounds: int, scale: float, first: Callable[[Column], Column],
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every usable vector to the nearest of ``k`` centroids after ``rounds`` of moving them.

    Vectors without exactly 64 components, or with a null or non-finite one, are left
    out. The first centroids are the ``k`` vectors with the smallest ``first(key)``, or
    all of them if there are fewer. Repeated rows count each time. Returns ``key`` under
    its own name, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``
    and ``centroid_sha256``, a digest of the centroid's components.
    """
    prepare(vectors)
    packed = to_planes(vectors, scale, key, vector)
    start = packed.orderBy(first(F.col("key")), "planes").limit(k).collect()
    centroids = np.array([row["planes"] for row in start], np.int64).view(np.uint64)
    if not start:
        centroids = np.zeros((1, 1), np.uint64)  # never used, as no vector is assigned
    for _ in range(rounds if start else 0):
        centroids = _new_centroids(packed, centroids)
    n_planes = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(_stacked(batch["planes"], n_planes).view(np.uint64), centroids)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found.astype(np.int32)), pa.array(distance)],
                                             ["key", "cluster", "distance"])

    key_type = packed.schema["key"].dataType.simpleString()
    assigned = staged(packed.mapInArrow(assign, f"key {key_type}, cluster int, distance bigint"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in  # at most one row per centroid
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest() for numbers in numbers_of(centroids).tolist()]
    about = vectors.sparkSession.createDataFrame(
        [(number, value, sum(inertia.values()), digests[number]) for number, value in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
