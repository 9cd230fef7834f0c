"""Transaction cleaning: deduplication, label filtering and null imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_sql_columns, double_literal, quoted, summarise
from riskloom.operators.quantiles import compute_medians


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows labelled legitimate (0) or fraudulent (1)."""
    return df.filter("label IN (0, 1)")


def get_dedup_columns(df: DataFrame) -> list[str]:
    """Return the deduplication key: every column except ``row_id`` and ``batch_no``."""
    return [name for name in df.columns if name not in ("row_id", "batch_no")]


def deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the lowest ``row_id``.

    Partial aggregation collapses duplicates before the shuffle, however often a row is repeated.
    """
    key_columns = [name for name in df.columns if name != "row_id"]
    return summarise(df, key_columns, row_id="min(row_id)").selectExpr(
        *map(quoted, df.columns)
    )


def clean(df: DataFrame) -> DataFrame:
    """Drop unlabelled rows and keep the first occurrence of each transaction."""
    return deduplicate(df.filter("label IS NOT NULL"))


def cleaning_report(raw_df: DataFrame, cleaned_df: DataFrame) -> dict[str, int]:
    """Count the rows that ``clean`` kept, dropped as unlabelled and dropped as duplicates."""
    n_rows, n_labelled = raw_df.selectExpr("count(*)", "count(label)").first()
    n_kept = cleaned_df.count()
    return {
        "n_rows": n_rows,
        "n_unlabelled": n_rows - n_labelled,
        "n_repeated": n_labelled - n_kept,
        "n_kept": n_kept,
    }


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in each given column with its fill value."""
    return with_sql_columns(
        df,
        **{
            name: f"coalesce({quoted(name)}, {double_literal(value)})"
            for name, value in fill_values.items()
        },
    )


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with full-table medians. This leaks future data, so use it for exploration, not training."""
    return fill_nulls(df, compute_medians(df, columns))
