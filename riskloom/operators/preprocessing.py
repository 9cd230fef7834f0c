"""Feature imputation, scaling and encoding, with statistics fitted on training rows only."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import array, with_sql_columns, double_literal, quoted
from riskloom.operators.categories import CategoryCodes, fit_codes, load_codes
from riskloom.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    OrderStatistics,
    get_bracketing_ranks,
    interpolate,
    compute_order_statistics,
    compute_quantiles,
)
from riskloom.runtime import run_concurrently, create_small_dataframe
from riskloom.sources.store import Store

# An interquartile range below this is rounding noise in a constant feature and is replaced with 1.
MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class Scaling:
    """Imputation and scaling parameters for one numeric feature: ``(coalesce(x, fill_value) - center) / spread``."""

    feature: str
    n_missing: int
    fill_value: float
    center: float
    spread: float

    def sql(self) -> str:
        imputed_expr = f"coalesce(try_cast({quoted(self.feature)} AS double), {double_literal(self.fill_value)})"
        return f"({imputed_expr} - {double_literal(self.center)}) / {double_literal(self.spread)}"


def fit_scalings(
    train_df: DataFrame, features: Sequence[str], least_spread: float = MIN_SPREAD
) -> list[Scaling]:
    """Fit median imputation followed by robust scaling on the median and interquartile range of the imputed values.

    Imputation only inserts copies of the median in the middle of the sorted values, so the imputed
    quartiles can be derived from ranks of the observed values without additional scans.
    """

    def to_observed_rank(stats: OrderStatistics, imputed_rank: int) -> int | None:
        midpoint = stats.n_values // 2
        if midpoint <= imputed_rank < midpoint + stats.n_missing:
            return None
        return (
            imputed_rank if imputed_rank < midpoint else imputed_rank - stats.n_missing
        )

    def get_required_ranks(stats: OrderStatistics) -> set[int]:
        imputed_ranks = get_bracketing_ranks(
            stats.n_values + stats.n_missing, QUARTILES
        )
        ranks = {to_observed_rank(stats, rank) for rank in imputed_ranks} - {None}
        return ranks | get_bracketing_ranks(stats.n_values, [MEDIAN])

    def build_scaling(feature: str, stats: OrderStatistics) -> Scaling:
        fill_value = stats.quantile(MEDIAN) or 0.0

        def get_imputed_value(rank: int) -> float:
            return stats.at_rank.get(to_observed_rank(stats, rank), fill_value)

        n_rows = stats.n_values + stats.n_missing
        q1, center, q3 = (
            interpolate(get_imputed_value, n_rows, level) or 0.0 for level in QUARTILES
        )
        is_constant = q3 == q1 or q3 - q1 < least_spread
        return Scaling(
            feature,
            stats.n_missing,
            fill_value,
            center,
            1.0 if is_constant else q3 - q1,
        )

    return [
        build_scaling(name, stats)
        for name, stats in compute_order_statistics(
            train_df, features, get_required_ranks
        ).items()
    ]


def build_scaling_table(spark: SparkSession, scalings: Sequence[Scaling]) -> DataFrame:
    schema = "feature string, n_missing bigint, fill_value double, center double, spread double"
    return create_small_dataframe(spark, map(astuple, scalings), schema)


@dataclass(frozen=True)
class Preprocessor:
    """Assembles ``features`` vectors: scaled numeric features followed by encoded categorical features."""

    scalings: list[Scaling]
    codes: CategoryCodes

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> Self:
        steps = {
            "scalings": lambda: fit_scalings(train_df, numeric),
            "codes": lambda: fit_codes(train_df, categorical),
        }
        return cls(**run_concurrently(train_df.sparkSession, steps))

    @property
    def numeric_features(self) -> list[str]:
        return [scaling.feature for scaling in self.scalings]

    @property
    def feature_names(self) -> list[str]:
        return self.numeric_features + self.codes.features

    @property
    def fill_values(self) -> dict[str, float]:
        return {scaling.feature: scaling.fill_value for scaling in self.scalings}

    def unscaled(self) -> Self:
        """Return a copy with the same imputation and encoding but no scaling."""
        return replace(
            self,
            scalings=[
                replace(scaling, center=0.0, spread=1.0) for scaling in self.scalings
            ],
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add or replace ``features``. A feature column absent from ``df`` is treated as all null."""
        columns = df.columns
        aligned_df = with_sql_columns(
            df, **{name: "NULL" for name in self.feature_names if name not in columns}
        )
        code_exprs = [
            f"double({quoted(name + '__code')})" for name in self.codes.features
        ]
        array_expr = array([*(scaling.sql() for scaling in self.scalings), *code_exprs])
        vector_expr = f"CAST({array_expr} AS array<double>) AS features"
        passthrough_columns = (
            quoted(name) for name in columns if name.lower() != "features"
        )
        return self.codes.encode(aligned_df, "__code").selectExpr(
            *passthrough_columns, vector_expr
        )

    def save(self, store: Store) -> None:
        scalings = [asdict(scaling) for scaling in self.scalings]
        record = {
            "feature_names": self.feature_names,
            "scalings": scalings,
            "codes": self.codes.save(store),
        }
        store.write_record("preprocessing", record)

    @classmethod
    def load(cls, store: Store) -> Self:
        record = store.read_record("preprocessing")
        return cls(
            [Scaling(**scaling) for scaling in record["scalings"]],
            load_codes(record["codes"], store),
        )


def scale_by_whole_table(df: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Add ``<prefix>_robust`` and ``<prefix>_standard`` for each column, using statistics over all rows.

    These statistics leak future data, so use this for exploration only, not for training.
    """
    columns = list(prefixes)
    moment_exprs = [
        f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 1))"
        for c in map(quoted, columns)
    ]
    stats = run_concurrently(
        df.sparkSession,
        {
            "moments": df.selectExpr(*moment_exprs).first,
            "quartiles": lambda: compute_quantiles(df, columns, QUARTILES),
        },
    )
    scaled_exprs = {}
    for column, (mean, stddev) in zip(columns, stats["moments"], strict=True):
        q1, median, q3 = stats["quartiles"][column]
        spread = 1.0 if q3 == q1 else q3 - q1
        scaled_exprs[f"{prefixes[column]}_robust"] = (
            f"({quoted(column)} - {double_literal(median)}) / {double_literal(spread)}"
        )
        scaled_exprs[f"{prefixes[column]}_standard"] = (
            f"({quoted(column)} - {double_literal(mean)}) / {double_literal(stddev)}"
        )
    return with_sql_columns(df, **scaled_exprs)
