"""K-means clustering of embeddings in exact integer arithmetic, so results do not depend on partitioning or retries.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks use the tree to assign their
vectors and compute partial sums per cluster, so vectors are never shuffled and skewed cluster sizes add no cost.
Only the centroids are collected to the driver, and their size is validated up front.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.functions.numeric import is_finite
from wattloom.llm.batches import (
    broadcast_object,
    flatten_list_array,
    matrix_to_list_array,
)
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.vantage_tree import VantageTree
from wattloom.operators.aggregates import aggregate
from wattloom.operators.joins import broadcast_if_bounded
from wattloom.sources.files import (
    Folder,
    materialize,
    new_scratch_folder,
    scratch_scope,
)

# Maximum number of components across all centroids, equivalent to a 128 MB broadcast.
_MAX_COMPONENTS = 1 << 24


class ClusteringConfig(NamedTuple):
    """K-means clustering parameters.

    Attributes:
        n_clusters: The number of centroids, capped at the number of vectors.
        dimensions: The required length of each vector.
        iterations: The maximum number of centroid updates.
        scale: The quantization factor. A component ``x`` becomes the integer ``floor(scale * x)``.
        seed: The sampling seed. The vectors with the smallest SHA-256 of ``<seed>:<vec_id>`` are the initial centroids.
        leaf_size: The maximum number of centroids per tree leaf. Does not affect the result.
    """

    n_clusters: int
    dimensions: int
    iterations: int = 10
    scale: int = 256
    seed: int = 0
    leaf_size: int = 4


def _quantize(embeddings: DataFrame, config: ClusteringConfig) -> DataFrame:
    max_magnitude = min(math.isqrt((2**63 - 1) // config.dimensions) // 2, 2**31) - 1
    scaled = f"double(x) * {config.scale:d}"
    overflow_error = (
        "raise_error('a component is too large for exact distances; lower the scale')"
    )
    is_valid = f"size(embedding) = {config.dimensions:d} AND forall(embedding, x -> {is_finite('double(x)')})"
    quantized = f"transform(embedding, x -> if(abs({scaled}) <= {max_magnitude}, int(floor({scaled})), {overflow_error}))"
    return embeddings.where(is_valid).selectExpr("vec_id", f"{quantized} AS vector")


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return flatten_list_array(lists)[0].astype(np.int64).reshape(-1, dimensions)


def _init_centroids(vectors: DataFrame, config: ClusteringConfig) -> np.ndarray:
    sample_order = F.expr(
        f"sha2('{config.seed:d}:' || string(vec_id), 256)"
    ).asc_nulls_last()
    return _to_matrix(
        vectors.orderBy(sample_order, "vector")
        .limit(config.n_clusters)
        .toArrow()["vector"],
        config.dimensions,
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, config: ClusteringConfig
) -> np.ndarray:
    """Recompute each centroid as the floored mean of its assigned vectors. Empty clusters keep their centroid."""
    tree = broadcast_object(
        vectors.sparkSession, VantageTree(centroids, config.leaf_size)
    )
    width = config.dimensions + 1

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(tree.value.centroids), width), np.int64)
        for batch in batches:
            points = _to_matrix(batch["vector"], config.dimensions)
            np.add.at(
                sums,
                tree.value.nearest(points).number,
                np.pad(points, [(0, 0), (0, 1)], constant_values=1),
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_by_cluster, "cell bigint, total bigint"
    )
    cell_totals = aggregate(partial_sums, ["cell"], {"total": "sum(total)"}).toArrow()
    tree.unpersist()
    totals = np.zeros((len(centroids), width), np.int64)
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, config: ClusteringConfig
) -> DataFrame:
    if not len(centroids):
        return vectors.selectExpr(
            "vec_id", "int(NULL) AS cluster", "bigint(NULL) AS distance"
        )
    tree = broadcast_object(
        vectors.sparkSession, VantageTree(centroids, config.leaf_size)
    )

    def assign_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_ids, distances, _ = tree.value.nearest(
                _to_matrix(batch["vector"], config.dimensions)
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": cluster_ids.astype(np.int32),
                    "distance": distances,
                }
            )

    assignment_schema = StructType.fromDDL("cluster int, distance bigint")
    return vectors.mapInArrow(
        assign_nearest, StructType([vectors.schema["vec_id"], *assignment_schema])
    )


@dataclass(frozen=True)
class Clusters:
    """A fitted model: ``centroids`` (one per row) and ``members`` (``vec_id``, ``cluster`` and squared ``distance``).

    Inputs must have ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are null, have the wrong
    length or contain a null or non-finite component are dropped. Ties go to the lowest cluster id. Duplicate rows are
    each counted and returned; they may produce identical initial centroids, in which case the later one gets no
    vectors while they remain identical. Null ids are sampled last as initial centroids. Empty input produces no
    centroids and no members. A component large enough to overflow a 64-bit squared distance (from about 740,000 at
    scale 256 and 64 dimensions) raises an error.
    """

    how: ClusteringConfig
    centroids: np.ndarray
    members: DataFrame

    @classmethod
    def fit(cls, embeddings: DataFrame, config: ClusteringConfig) -> "Clusters":
        """Cluster all valid vectors with Lloyd's algorithm and assign them to the final centroids."""
        if not 0 < config.n_clusters * config.dimensions <= _MAX_COMPONENTS:
            raise ValueError(
                f"the centroids must have between 1 and {_MAX_COMPONENTS} components in all"
            )
        members_folder = new_scratch_folder(embeddings.sparkSession, "cluster-members")
        with scratch_scope():
            vectors = MaterializedResult(
                _quantize(embeddings, config), "integer-vectors"
            ).rows
            centroids = _init_centroids(vectors, config)
            for _ in range(config.iterations if len(centroids) else 0):
                previous_centroids, centroids = centroids, _update_centroids(
                    vectors, centroids, config
                )
                if np.array_equal(previous_centroids, centroids):
                    break
            return cls(
                config,
                centroids,
                materialize(
                    _assign_clusters(vectors, centroids, config), members_folder
                ),
            )

    def save(self, folder: str) -> None:
        """Save the model to a new folder. Centroids are written last, so an interrupted save cannot be loaded."""
        self.members.write.parquet(f"{folder}/members")
        self.summary().withMetadata("centroid", self.how._asdict()).write.parquet(
            f"{folder}/centroids"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Clusters":
        """Load a previously saved model, for example to assign new vectors to its clusters."""
        centroids_df = spark.read.parquet(f"{folder}/centroids")
        if not Folder(spark, f"{folder}/centroids").holds("_SUCCESS"):
            raise FileNotFoundError(
                f"the centroids in {folder} were not written to their end"
            )
        config = ClusteringConfig(**centroids_df.schema["centroid"].metadata)
        centroids = _to_matrix(
            centroids_df.toArrow().sort_by("cluster")["centroid"], config.dimensions
        )
        return cls(config, centroids, spark.read.parquet(f"{folder}/members"))

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return the nearest ``cluster`` and its ``distance`` for new vectors, or nulls if there are no centroids."""
        return _assign_clusters(
            _quantize(embeddings, self.how), self.centroids, self.how
        )

    def summary(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid``, ``size`` and ``cluster_inertia`` (summed squared distance)."""
        cluster_ids = np.arange(len(self.centroids), dtype=np.int32)
        centroids = pa.table(
            {"cluster": cluster_ids, "centroid": matrix_to_list_array(self.centroids)}
        )
        stats = aggregate(
            self.members,
            ["cluster"],
            {"size": "count(*)", "cluster_inertia": "sum(distance)"},
        )
        return (
            self.members.sparkSession.createDataFrame(centroids)
            .join(stats, "cluster", "left")
            .fillna(0)
        )

    def with_clusters(self, cluster_attributes: DataFrame) -> DataFrame:
        """Join the members to a narrow table of per-cluster attributes on ``cluster``."""
        return self.members.join(
            broadcast_if_bounded(cluster_attributes, len(self.centroids)), "cluster"
        )
