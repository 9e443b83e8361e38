"""Fact-to-dimension joins for dimensions of any size, with hot keys salted to mitigate skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.operators.sizing import fits_broadcast

# Keys with more rows than this are salted.
ROWS_PER_SPLIT = 10_000
# Only the most frequent keys are salted. Any other key has under 1/1000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000


def _hot_keys(counts: DataFrame) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys, each with its number of salt buckets."""
    max_buckets = 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.toDF("_hot_key", "_rows")
    top_keys = (
        counts.filter(F.col("_rows") > ROWS_PER_SPLIT)
        .orderBy(F.desc("_rows"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = F.least(F.ceil(F.col("_rows") / ROWS_PER_SPLIT), F.lit(max_buckets))
    return top_keys.select("_hot_key", n_buckets.alias("_splits"))


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[Column | str],
    counts: DataFrame,
) -> DataFrame:
    hot_keys = F.broadcast(_hot_keys(counts))
    n_buckets = F.coalesce(F.col("_splits"), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_splits")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), n_buckets))
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0).cast("long"), n_buckets - 1))
    )
    return salted_rows.join(replicated_dimension, [key, "_salt"], "left").drop("_salt")


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[Column | str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to a ``dimension`` that has one row per ``key``. Null keys never match.

    A dimension within the session's broadcast threshold is joined without shuffling ``rows``. A larger
    one uses a shuffle join: hot keys, including null, are salted with the hash of ``spread_by``, and
    only their dimension rows are replicated across the salt buckets. Detecting hot keys takes an
    extra scan of ``rows``, unless ``counts`` supplies the row count per key.
    """
    if fits_broadcast(dimension):
        return rows.join(dimension, key, "left")
    return _salted_join(
        rows,
        dimension,
        key,
        spread_by,
        rows.groupBy(key).count() if counts is None else counts,
    )


def _build_membership_flags(members: DataFrame, key: str, flag: str) -> DataFrame:
    return members.toDF(key).distinct().withColumn(flag, F.lit(True))


def membership_requires_shuffle(members: DataFrame) -> bool:
    """Return whether ``with_membership_flag`` needs a shuffle join for these members."""
    return not fits_broadcast(_build_membership_flags(members, "key", "flag"))


def with_membership_flag(
    rows: DataFrame,
    members: DataFrame,
    key: str,
    flag: str,
    spread_by: Sequence[Column | str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether ``key`` occurs in the single-column ``members``."""
    return join_dimension(
        rows, _build_membership_flags(members, key, flag), key, spread_by, counts
    ).withColumn(flag, F.col(flag).isNotNull())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
