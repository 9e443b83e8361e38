"""DataFrame union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def pad_empty_groups(
    rows: DataFrame, label_col: str, values: Iterable[str]
) -> DataFrame:
    """Append a row of nulls for each given value of ``label_col``, so that grouping by it includes empty groups."""
    one_row = rows.sparkSession.range(1, numPartitions=1)
    return union_all(
        [rows, one_row.select(F.explode(F.lit(list(values))).alias(label_col))]
    )
