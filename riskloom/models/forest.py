"""Random forest, using Spark ML for small training sets and trunk-and-branch training for large ones.

In Spark ML every task keeps and shuffles a histogram for every frontier node, and a large training set has hundreds
of thousands. Above ``MAX_SPARK_ML_ROWS`` only the few largest nodes are built from scans, as for extra trees. Both
implementations use the same hyperparameters, but their random sampling and bin edges differ, so their trees do too.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import with_sql_columns, double_literal
from riskloom.models.base import LeafProbabilityModel
from riskloom.models.binning import bin_edges
from riskloom.models.extra_trees import ExtraTrees, fit_forest_parts
from riskloom.models.leaf_paths import PATHS_SCHEMA, extract_tree_paths
from riskloom.models.random_cuts import MIN_LEAF_ROWS, GrowthConfig
from riskloom.sources.store import Store

N_TREES = 200
MAX_DEPTH = 14
MAX_SPARK_ML_ROWS = 200_000
# This gives 32 candidate splits per feature; Spark ML has 31.
SPLITS_PER_CLASS = 16


@dataclass(frozen=True)
class Forest(LeafProbabilityModel):
    """A Spark ML random forest that scores rows by the mean leaf fraud probability across trees."""

    trees: RandomForestClassificationModel

    def score(self, vectors: DataFrame) -> DataFrame:
        predictions = self.trees.transform(
            vectors.withColumn("_vector", array_to_vector("features"))
        )
        return predictions.withColumn("score", vector_to_array("_shares")[1]).drop(
            "_vector", "_shares"
        )

    def leaf_paths(self) -> DataFrame:
        # Spark ML exposes tree nodes to Python only through the saved model data.
        temp_store = Store.at(SparkSession.active(), None)
        self.trees.save(temp_store.path("trees"))
        saved_nodes = temp_store.spark.read.parquet(
            temp_store.path("trees/data")
        ).select("treeID", "nodeData.*")
        nodes = saved_nodes.selectExpr(
            *("treeID", "id", "leftChild", "rightChild"),
            "split.featureIndex AS feature",
            "get(split.leftCategoriesOrThreshold, 0) AS cut",
            f"try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]) / {self.trees.getNumTrees} AS share",
        )
        return (
            nodes.groupBy("treeID")
            .applyInArrow(_extract_paths_from_tree, PATHS_SCHEMA)
            .filter("share > 0")
        )

    def save(self, store: Store) -> dict:
        with store.new_bundle("forest") as bundle:
            self.trees.save(bundle.path("trees"))
        return {}

    @classmethod
    def load(cls, record: dict, store: Store) -> Self:
        return cls(
            RandomForestClassificationModel.load(store.bundle("forest").path("trees"))
        )


def fit_forest(
    train: DataFrame, n_features: int, fraud_weight: float, seed: int
) -> Forest:
    """Fit each tree on a bootstrap sample of ``train``, considering ``sqrt(n_features)`` features at each node."""
    # Rounding the weight to float32 keeps its sums exact, so summation order cannot break ties between splits.
    weighted = with_sql_columns(
        train, weight=f"if(label = 1, double(float({double_literal(fraud_weight)})), 1)"
    )
    classifier = RandomForestClassifier(
        featuresCol="_vector",
        weightCol="weight",
        probabilityCol="_shares",
        rawPredictionCol="",
        predictionCol="",
        numTrees=N_TREES,
        maxDepth=MAX_DEPTH,
        featureSubsetStrategy=str(math.isqrt(n_features)),
        minInstancesPerNode=MIN_LEAF_ROWS,
        # Cache each row's node ID, or every task would receive and traverse the whole forest at every level.
        cacheNodeIds=True,
        maxMemoryInMB=512,
        seed=seed,
    )
    return Forest(
        classifier.fit(
            weighted.select(
                "label", "weight", array_to_vector("features").alias("_vector")
            )
        )
    )


class LargeForest(ExtraTrees):
    """A random forest that is stored, scored and explained as a table of trunks and branches."""


def fit_large_forest(
    train: DataFrame,
    counts: Mapping[int, int],
    fraud_weight: float,
    seed: int,
    n_trees: int = N_TREES,
) -> LargeForest:
    """Fit a random forest on a large training set with ``label``, ``features`` and a unique row ID in ``place``."""
    edges = bin_edges(train, SPLITS_PER_CLASS)
    growth = GrowthConfig(MAX_DEPTH, searched_bins=edges.shape[1], is_bagged=True)
    return LargeForest(
        edges,
        n_trees,
        *fit_forest_parts(train, counts, fraud_weight, seed, n_trees, edges, growth),
    )


def _extract_paths_from_tree(tree: pa.Table) -> pa.Table:
    nodes = tree.sort_by("id")
    child = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
    feature, threshold, node_value = (
        nodes[name].to_numpy() for name in ("feature", "cut", "share")
    )
    is_internal = child[:, 0] >= 0
    return extract_tree_paths(
        [0] if is_internal[0] else [],
        feature,
        threshold,
        np.where(is_internal[child], child, -1),
        node_value[child],
    )
