"""Regularised logistic regression. Scoring is a plain SQL expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.sql import array, with_sql_columns, double_literal
from riskloom.models.base import LogOddsModel
from riskloom.models.blocks import cached, to_matrix_blocks
from riskloom.models.newton import minimise_softplus

# The weight of the loss relative to the L2 penalty, usually called C.
INVERSE_REGULARISATION = 0.5
# A longer sum, fused with vector assembly by whole-stage codegen, exceeds the JVM's 8,000-byte JIT limit per method.
MAX_FUSED_TERMS = 20


@dataclass(frozen=True)
class LinearModel(LogOddsModel):
    """Predicts log-odds as ``intercept + coefficients @ features``. ``objective`` is the final training objective."""

    coefficients: np.ndarray
    intercept: float
    objective: float | None = None

    def margin(self) -> str:
        terms = (
            f"{double_literal(weight)} * features[{i}]"
            for i, weight in enumerate(self.coefficients)
        )
        if len(self.coefficients) <= MAX_FUSED_TERMS:
            return " + ".join([double_literal(self.intercept), *terms])
        # The same additions in the same order, but the lambda excludes this operator from whole-stage codegen.
        return f"reduce({array(terms)}, {double_literal(self.intercept)}, (so_far, term) -> so_far + term)"

    def log_odds(self, vectors: DataFrame) -> DataFrame:
        return with_sql_columns(vectors, score=self.margin())

    def attribute(self, vectors: DataFrame, background: DataFrame) -> DataFrame:
        """Add ``base_value`` (the mean background log-odds) and ``contributions``, which together sum to the log-odds.

        For a linear model these are the exact Shapley values (Lundberg and Lee, 2017).
        """
        means_expr = array(
            f"coalesce(avg(features[{i}]), 0)" for i in range(len(self.coefficients))
        )
        _, means = background.selectExpr("count(*)", means_expr).first()
        contributions = (
            f"{double_literal(w)} * (features[{i}] - {double_literal(means[i])})"
            for i, w in enumerate(self.coefficients)
        )
        base_value = double_literal(self.intercept + self.coefficients @ means)
        return with_sql_columns(
            vectors,
            base_value=base_value,
            contributions=f"CAST({array(contributions)} AS array<double>)",
        )


def fit_logistic(
    train: DataFrame, n_features: int, class_weights: Mapping[int, float]
) -> LinearModel:
    """Minimise ``||coefficients||^2 / 2`` plus C times the weighted log loss. The intercept is not penalised."""
    weights = INVERSE_REGULARISATION * np.array([class_weights[0], class_weights[1]])

    def to_softplus_rows(block: np.ndarray) -> np.ndarray:
        labels = block[:, -1].astype(int)
        sign = 1.0 - 2 * labels
        return np.column_stack([block[:, :-1] * sign[:, None], sign, weights[labels]])

    zeros = np.zeros(n_features + 1)
    with cached(to_matrix_blocks(train, "label").map(to_softplus_rows)) as blocks:
        optimum = minimise_softplus(
            blocks, ridge=np.append(np.ones(n_features), 0.0), tilt=zeros, start=zeros
        )
    return LinearModel(optimum.point[:-1], float(optimum.point[-1]), optimum.value)
