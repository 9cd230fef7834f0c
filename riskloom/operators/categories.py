"""Ordinal encoding of string features: a value's code is its zero-based index among the sorted training values.

Strings are not normalised. Small vocabularies are inlined as literals in the query plan. Since cardinality
is unbounded, larger ones are kept in a lookup table and joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import array, with_sql_columns, quoted, summarise, text
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize
from riskloom.sources.store import Store

UNKNOWN_CODE = -1
MAX_INLINE_LEVELS = 128


@dataclass(frozen=True)
class InlineCodes:
    """Ordinal codes held in memory as the known levels of each feature, in code order."""

    levels: dict[str, list[str]]

    @property
    def features(self) -> list[str]:
        return list(self.levels)

    def encode(self, df: DataFrame, suffix: str) -> DataFrame:
        """Add a code column for each feature; null and unseen values get ``UNKNOWN_CODE``."""
        code_exprs = {}
        for feature, levels in self.levels.items():
            position_expr = f"array_position(CAST({array(map(text, levels))} AS array<string>), string({quoted(feature)}))"
            code_exprs[feature + suffix] = (
                f"coalesce(int({position_expr}) - 1, {UNKNOWN_CODE})"
            )
        return with_sql_columns(df, **code_exprs)

    def save(self, store: Store) -> dict:
        """Return the metadata that ``load_codes`` needs to restore these codes."""
        return {"levels": self.levels}


@dataclass(frozen=True)
class LookupTableCodes:
    """Ordinal codes held in a lookup ``table`` of (feature, level, code)."""

    features: list[str]
    table: DataFrame

    def encode(self, df: DataFrame, suffix: str) -> DataFrame:
        n_rows = df.count()
        for feature in self.features:
            lookup = self.table.filter(f"feature = {text(feature)}").selectExpr(
                "level AS _level", "code AS _code"
            )
            keyed = with_sql_columns(df, _level=f"string({quoted(feature)})")
            joined = join_lookup(keyed, lookup, "_level", "left", n_rows)
            df = with_sql_columns(
                joined, **{feature + suffix: f"coalesce(_code, {UNKNOWN_CODE})"}
            ).drop("_level", "_code")
        return df

    def save(self, store: Store) -> dict:
        store.write("code_table", self.table)
        return {"features": self.features}


CategoryCodes = InlineCodes | LookupTableCodes


def fit_codes(train_df: DataFrame, features: Sequence[str]) -> CategoryCodes:
    """Assign ordinal codes to the distinct non-null values of each feature in code point order."""
    if not features:
        return InlineCodes({})
    levels = _unpivot_categories(train_df, features).distinct()
    level_rows = levels.limit(MAX_INLINE_LEVELS + 1).collect()
    if len(level_rows) <= MAX_INLINE_LEVELS:
        return InlineCodes(
            {
                name: sorted(row.level for row in level_rows if row.feature == name)
                for name in features
            }
        )
    ranked = add_running_totals(
        materialize(levels), ["feature"], ["level"], {"levels": "1"}
    )
    table = materialize(
        ranked.selectExpr("feature", "level", "int(levels_before) AS code")
    )
    return LookupTableCodes(list(features), table)


def load_codes(metadata: dict, store: Store) -> CategoryCodes:
    """Restore codes from ``store`` using the ``metadata`` returned by ``save``."""
    if "levels" in metadata:
        return InlineCodes(metadata["levels"])
    table = store.read("code_table", "feature string, level string, code int")
    return LookupTableCodes(metadata["features"], table)


def compute_modes(df: DataFrame, features: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent value of each string feature; ties go to the first in code point order."""
    if not features:
        return {}
    counts = summarise(
        _unpivot_categories(df, features), ["feature", "level"], n="count(*)"
    )
    modes = summarise(
        counts, ["feature"], level="min_by(level, struct(-n, level))"
    ).collect()
    return dict.fromkeys(features) | dict(modes)


def _unpivot_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = array(
        f"struct({text(name)} AS feature, string({quoted(name)}) AS level)"
        for name in features
    )
    return df.selectExpr(f"inline({pairs})").filter("level IS NOT NULL")
