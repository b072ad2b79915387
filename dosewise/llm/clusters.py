"""Centroid clustering over a vector-approximation file.

Vectors are whole numbers. Each component falls into one of 64 cells of its
dimension, so a vector takes one small code per dimension; the full vectors lie
in files beside them. For each centroid a table gives the least and greatest
squared difference that a cell allows. Summed over a vector's codes they bound
its distance to every centroid, and only where those intervals leave a choice,
or leave a needed value open, is the full vector fetched. Cells in the middle
of a dimension are as narrow as its spread permits. Where they hold one number
each, the code itself tells the vector.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.stored import stored
from dosewise.session import full_path, ship_package, work_dir

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
CELLS = 64
#: Standard deviations that the cells of equal width cover; the two outer cells hold the rest.
COVERED = 7.0
#: Larger components count as this much, so that sums of squares stay exact.
LARGEST = 1 << 27
BLOCK = 4096
#: Full vectors closer together than this are fetched in one read.
GAP = 64

BLOCKS = "file string, position bigint, ids array<bigint>, codes binary, labels binary, distances array<bigint>, moved array<bigint>"


def whole_vectors(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The vectors of a batch in whole steps of 1 / SCALE."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dimensions)


class Cells:
    """The range of whole numbers in each cell of each dimension."""

    def __init__(self, count: int, total: np.ndarray, squares: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        spread = np.sqrt(np.maximum(squares / count - (total / count) ** 2, 0))
        self.width = np.maximum(1, np.rint(COVERED * spread / (CELLS - 2))).astype(np.int64)
        self.start = np.floor(total / count).astype(np.int64) - (CELLS // 2 - 1) * self.width
        edges = self.start[:, None] + np.arange(CELLS - 1) * self.width[:, None]
        self.low = np.column_stack([np.minimum(low, edges[:, 0] - 1), edges])
        self.high = np.column_stack([edges - 1, np.maximum(high, edges[:, -1])])

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.start) // self.width + 1, 0, CELLS - 1).astype(np.uint8)

    def bounds(self, codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance of each coded vector to each centroid."""
        least, most = np.zeros((2, len(codes), len(centroids)), np.int64)
        for d in range(codes.shape[1]):
            below, above = self.low[d][:, None] - centroids[:, d], centroids[:, d] - self.high[d][:, None]
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[codes[:, d]]
            most += (np.maximum(-below, -above) ** 2)[codes[:, d]]
        return least, most


def fetch(source: pa.NativeFile, position: int, rows: np.ndarray, dimensions: int) -> np.ndarray:
    """Full vectors by their ascending rows in a block; neighbours come in one read."""
    out = np.zeros((len(rows), dimensions), np.int64)
    size = 4 * dimensions
    cuts = np.flatnonzero(np.diff(rows) > GAP) + 1
    for part in np.split(np.arange(len(rows)), cuts) if len(rows) else ():
        first, last = int(rows[part[0]]), int(rows[part[-1]])
        data = np.frombuffer(source.read_at((last - first + 1) * size, position + first * size), "<i4")
        out[part] = data.reshape(-1, dimensions)[rows[part] - first]
    return out


def assign(blocks: DataFrame, folder: str, cells: Cells, centroids: np.ndarray, distances: bool) -> DataFrame:
    """The blocks with each vector's nearest centroid (the first of equals).

    ``moved`` has, per centroid, what vectors that came or left since the last
    assignment add to its number of vectors and to their sum. Distances are
    worked out if they are asked for.
    """
    dimensions = centroids.shape[1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, source = None, None
        exact_cells = cells.low == cells.high
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, source = row["file"], store.open_input_file(f"{root}/{row['file']}")
                codes = np.frombuffer(row["codes"], np.uint8).reshape(-1, dimensions)
                before = np.frombuffer(row["labels"], "<i2")
                least, most = cells.bounds(codes, centroids)
                label, distance = least.argmin(1), least.min(1)
                exact = exact_cells[np.arange(dimensions), codes].all(1)
                open_choice = (least <= most.min(1)[:, None]).sum(1) > 1
                asked = np.flatnonzero(~exact & (open_choice | distances))
                full = fetch(source, row["position"], asked, dimensions)
                for k in range(0, len(asked), 256):
                    apart = ((full[k : k + 256, None, :] - centroids) ** 2).sum(2)
                    label[asked[k : k + 256]], distance[asked[k : k + 256]] = apart.argmin(1), apart.min(1)
                # Sums change only by vectors that changed their centroid.
                changed = label != before
                vectors = cells.low[np.arange(dimensions), codes]
                vectors[asked] = full
                missing = np.setdiff1d(np.flatnonzero(changed & ~exact), asked, assume_unique=True)
                vectors[missing] = fetch(source, row["position"], missing, dimensions)
                moved = np.zeros((len(centroids), dimensions + 1), np.int64)
                ones = np.column_stack([np.ones(len(vectors), np.int64), vectors])
                for k in range(len(centroids)):
                    moved[k] = ones[changed & (label == k)].sum(0) - ones[changed & (before == k)].sum(0)
                row |= {"labels": label.astype("<i2").tobytes(), "distances": distance if distances else None, "moved": moved.ravel()}
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    return blocks.mapInArrow(work, BLOCKS)


def approximate(vectors: DataFrame, folder: str, cells: Cells, dimensions: int) -> DataFrame:
    """Write full vectors to files in ``folder`` and return blocks of their codes."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, out, position = f"{uuid.uuid4().hex}.vectors", None, 0
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                part = batch.slice(k, BLOCK)
                values = whole_vectors(part, dimensions)
                out.write(values.astype("<i4").tobytes())
                columns = [[name], [position], [part.column("vec_id")], [cells.codes(values).tobytes()], [np.full(len(values), -1, "<i2").tobytes()], [None], [None]]
                kinds = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["file", "position", "ids", "codes", "labels", "distances", "moved"])
                position += 4 * values.size
        if out is not None:
            out.close()

    return vectors.mapInArrow(write, BLOCKS)


def dimension_cells(vectors: DataFrame, dimensions: int) -> Cells | None:
    """Cells from the mean, spread and range of each dimension over all vectors; None without vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = whole_vectors(batch, dimensions)
                columns = [np.arange(dimensions), np.full(dimensions, len(x)), x.sum(0), (x.astype(float) ** 2).sum(0), x.min(0), x.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["d", "n", "total", "squares", "low", "high"])

    parts = vectors.mapInArrow(add_up, "d bigint, n bigint, total bigint, squares double, low bigint, high bigint")
    rows = parts.groupBy("d").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("low"), F.max("high")).orderBy("d").collect()
    if not rows:
        return None
    _, count, *columns = (np.array(c) for c in zip(*rows))
    return Cells(int(count[0]), *columns)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 1) -> DataFrame:
    """Cluster the vectors of (vec_id, embedding) around centroids of whole numbers.

    Components count in whole steps of 1/64, rounded down. The first centroids
    are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each round
    assigns all vectors and moves every centroid that has any to their mean,
    rounded down. Returns vec_id, cluster, distance (squared), cluster_inertia,
    inertia (distances summed over the cluster and over all) and centroid (its
    components). Left out are vectors without an id, of another length, or with
    a missing or infinite component; repeated ids count each. With fewer
    vectors than clusters each starts one, an empty table gives no rows, and
    other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    known = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null").where((F.size("vector") == dimensions) & known)
    cells = dimension_cells(rows, dimensions)
    if cells is None:
        kinds = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return spark.createDataFrame([], kinds)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn, "vector").limit(clusters).toArrow()
    centroids = whole_vectors(first.combine_chunks().to_batches()[0], dimensions)

    folder = full_path(spark, work_dir(spark, "vectors"))
    blocks = stored(approximate(rows, folder, cells, dimensions), "approximations")
    totals = np.zeros((len(centroids), dimensions + 1), object)
    for _ in range(rounds):
        blocks = stored(assign(blocks, folder, cells, centroids, False), "assigned")
        for place, change in blocks.select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col")).collect():
            totals.flat[place] += change
        centroids = np.array([[x // t[0] for x in t[1:]] if t[0] else c for t, c in zip(totals, centroids)], np.int64)
    placed = assign(blocks, folder, cells, centroids, True)

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                labels = np.frombuffer(batch.column("labels")[row].as_py(), "<i2").astype(np.int32)
                columns = [batch.column("ids")[row].values, pa.array(labels), batch.column("distances")[row].values]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    near = stored(placed.select("ids", "labels", "distances").mapInArrow(unfold, "vec_id bigint, cluster int, distance bigint"), "nearest")
    sums = {r.cluster: r.total for r in near.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(k, total, sum(sums.values()), centroids[k].tolist()) for k, total in sums.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row for each cluster.
    return near.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, with a digest of each cluster's centroid."""
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    return cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
