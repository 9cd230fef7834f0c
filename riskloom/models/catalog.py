"""Fit, ensemble, save and load models by name."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame

from riskloom.functions.randomness import random_bits
from riskloom.functions.sql import with_sql_columns, double_literal
from riskloom.models.base import Model, NoveltyModel, TooLittleDataError
from riskloom.models.boosting import BOOSTER_CONFIGS, BoostedTrees, fit_boosting
from riskloom.models.extra_trees import ExtraTrees, fit_extra_trees
from riskloom.models.forest import (
    MAX_SPARK_ML_ROWS,
    Forest,
    LargeForest,
    fit_forest,
    fit_large_forest,
)
from riskloom.models.isolation import IsolationForest, fit_isolation_forest
from riskloom.models.logistic import LinearModel, fit_logistic
from riskloom.models.mahalanobis import MahalanobisDistance, fit_mahalanobis
from riskloom.models.one_class import KernelBoundary, fit_kernel_boundary
from riskloom.operators.balancing import rebalance
from riskloom.operators.neighbours import NEAR_ENOUGH
from riskloom.operators.splits import MAX_FRAUD_WEIGHT, count_classes
from riskloom.runtime import materialize
from riskloom.settings import (
    CLASSIFIERS,
    NOVELTY_MODELS,
    SEED,
    RunSettings,
    require_choice,
)
from riskloom.sources.store import Store

# In tree training, every task reports statistics for every active node, so overhead dominates for tiny partitions.
MIN_TREE_TASK_ROWS = 1_500
MAX_TREE_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Ensemble(Model):
    """Predicts the weighted mean of its members' probabilities, or the unweighted mean if the weights sum to zero."""

    members: dict[str, Model]
    weights: dict[str, float]

    def score(self, vectors: DataFrame) -> DataFrame:
        total_weight = sum(self.weights.values())
        scored_df = with_sql_columns(vectors, _blend="0D")
        for name, member in self.members.items():
            weight = (
                self.weights[name] / total_weight
                if total_weight
                else 1 / len(self.members)
            )
            scored_df = with_sql_columns(
                member.score(scored_df),
                _blend=f"_blend + {double_literal(weight)} * score",
            )
        return with_sql_columns(scored_df, score="least(_blend, 1D)").drop("_blend")

    def save(self, store: Store) -> dict:
        member_records = {
            name: save_model(member, store.child(name))
            for name, member in self.members.items()
        }
        return {"members": member_records, "weights": self.weights}

    @classmethod
    def load(cls, record: dict, store: Store) -> Self:
        members = {
            name: load_model(member_record, store.child(name))
            for name, member_record in record["members"].items()
        }
        return cls(members, record["weights"])


_CLASSIFIER_KINDS = (
    LinearModel,
    Forest,
    LargeForest,
    ExtraTrees,
    BoostedTrees,
    Ensemble,
)
_KINDS = {
    model_cls.__name__: model_cls
    for model_cls in (
        *_CLASSIFIER_KINDS,
        IsolationForest,
        KernelBoundary,
        MahalanobisDistance,
    )
}


def save_model(model: Model, store: Store) -> dict:
    """Return a JSON-serializable record of the model, writing any large artifacts to ``store``."""
    return {"kind": type(model).__name__, "parameters": model.save(store)}


def load_model(record: dict, store: Store) -> Model:
    return _KINDS[record["kind"]].load(record["parameters"], store)


def fit_model(
    name: str, train: DataFrame, settings: RunSettings = RunSettings()
) -> Model:
    """Fit the named classifier or novelty model on feature vectors with ``row_id`` and ``label``."""
    return (
        fit_novelty(name, train, settings.seed)
        if name in NOVELTY_MODELS
        else fit_classifier(name, train, settings)
    )


def fit_classifier(
    name: str, train: DataFrame, settings: RunSettings = RunSettings()
) -> Model:
    """Fit the named classifier using the configured class balancing strategy."""
    return fit_on_balanced(name, balance_classes(train, settings), settings)


def balance_classes(train: DataFrame, settings: RunSettings) -> DataFrame:
    """Apply the configured class balancing. Approximate nearest neighbours suffice for synthetic oversampling."""
    rows = train.select("row_id", "label", "features")
    balanced_df = rebalance(
        rows,
        settings.balance_strategy,
        settings.balance_ratio,
        settings.seed,
        NEAR_ENOUGH,
    )
    return rows if balanced_df is rows else materialize(balanced_df)


def fit_on_balanced(name: str, rows: DataFrame, settings: RunSettings) -> Model:
    """Fit the named classifier on the output of ``balance_classes``.

    Class weights apply only with the 'class_weight' strategy, since resampling already corrects the imbalance.
    """
    require_choice("model", name, CLASSIFIERS)
    counts = count_classes(rows)
    if not all(counts.values()):
        raise TooLittleDataError(
            "a classifier needs both legitimate and fraudulent training rows"
        )
    n_rows = sum(counts.values())
    is_weighted = settings.balance_strategy == "class_weight"
    class_weights = {
        label: n_rows / (2 * count) if is_weighted else 1.0
        for label, count in counts.items()
    }

    if name == "logistic":
        return fit_logistic(rows, len(rows.first().features), class_weights)
    shuffle_key = random_bits(
        settings.seed, "place", "row_id", "if(row_id IS NULL, features, NULL)"
    )
    keyed_df = with_sql_columns(rows, place=shuffle_key).drop("row_id")
    fraud_weight = class_weights[1] / class_weights[0]
    if name in BOOSTER_CONFIGS:
        max_weight = MAX_FRAUD_WEIGHT if name == "boosting" else math.inf
        return fit_boosting(
            keyed_df,
            counts,
            min(fraud_weight, max_weight),
            BOOSTER_CONFIGS[name],
            settings.seed,
        )
    if name == "extra_trees":
        return fit_extra_trees(rows, counts, fraud_weight, settings.seed)
    if n_rows > MAX_SPARK_ML_ROWS:
        return fit_large_forest(keyed_df, counts, fraud_weight, settings.seed)
    rows = _shuffle_and_partition(keyed_df, n_rows)
    return fit_forest(rows, len(rows.first().features), fraud_weight, settings.seed)


def fit_novelty(name: str, train: DataFrame, seed: int = SEED) -> NoveltyModel:
    """Fit the named novelty model on legitimate rows. Fraud rows only determine the fraction of rows to flag."""
    require_choice("novelty model", name, NOVELTY_MODELS)
    counts = count_classes(train)
    if not counts[0]:
        raise TooLittleDataError("a novelty model needs legitimate training rows")
    legitimate_df = train.filter("label = 0").select("row_id", "features")
    fraud_rate = Fraction(counts[1], sum(counts.values()))
    if name == "novelty_distance":
        return fit_mahalanobis(legitimate_df, counts[0], fraud_rate)
    fit = fit_isolation_forest if name == "novelty_forest" else fit_kernel_boundary
    return fit(legitimate_df, counts[0], fraud_rate, seed)


def _shuffle_and_partition(keyed_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by a pseudorandom key derived from row contents, so fits are reproducible on any cluster.

    Partition count and size both grow with the square root of ``n_rows`` until the size reaches ``MAX_TREE_TASK_ROWS``.
    """
    n_partitions = math.ceil(
        max(math.sqrt(n_rows / MIN_TREE_TASK_ROWS), n_rows / MAX_TREE_TASK_ROWS)
    )
    return materialize(
        keyed_df.repartition(n_partitions, "place").sortWithinPartitions("place")
    )
