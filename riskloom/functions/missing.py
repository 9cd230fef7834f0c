"""Missing-value handling. Sources normalize NaN to null, so downstream operators only need to check for null."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import quoted


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    columns = [
        (quoted(name), dtype in ("double", "float")) for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if is_float else name
            for name, is_float in columns
        )
    )
