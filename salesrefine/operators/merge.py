"""Upsert planning for partitioned tables that hold the latest version of each key."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesrefine.functions.columns import alias_columns
from salesrefine.operators.dedup import keep_latest, keep_latest_screened
from salesrefine.operators.joins import join_null_safe
from salesrefine.operators.screening import (
    split_by_keys,
    split_duplicate_candidates,
    should_prefilter,
)
from salesrefine.operators.unions import union_all
from salesrefine.session import materialize

Partition = tuple[str, ...]

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(partition_by: Iterable[str]) -> Column:
    """Return a row's partition values as an array of strings, as they appear in the partition path."""
    return F.array(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))
            for name in partition_by
        )
    )


def partition_filter(
    partition_by: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a predicate on partition columns only, so that Spark prunes all other partitions."""
    partition_paths = F.split(
        F.lit(" ".join("/".join(values) for values in partitions)), " "
    )
    return F.array_contains(
        partition_paths, F.concat_ws("/", partition_values(partition_by))
    )


def collect_partitions(rows: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    """Collect the distinct partitions of ``rows`` in sorted order."""
    return sorted(
        tuple(values)
        for (values,) in rows.select(partition_values(partition_by))
        .distinct()
        .collect()
    )


@dataclass(frozen=True)
class Merge:
    """A merge plan: the rows a batch adds and removes, and the full contents of the affected partitions.

    The ``rewritten`` rows are already clustered by partition, so they can be written without rebalancing.
    """

    added: DataFrame
    removed: DataFrame
    partitions: list[Partition]
    rewritten: DataFrame

    @classmethod
    def of(
        cls,
        target: DataFrame,
        added: DataFrame,
        removed: DataFrame,
        affected_partitions: Iterable[Sequence[str]],
        keys: Sequence[str],
        partition_by: Sequence[str],
    ) -> "Merge":
        """Build a merge plan from the added and removed rows, which must belong to ``affected_partitions``."""
        partitions = sorted(set(map(tuple, affected_partitions)))
        existing_rows = target.filter(partition_filter(partition_by, partitions))
        removed_keys = removed.select(*keys)
        candidates, *unchanged_dfs = split_by_keys(existing_rows, removed_keys)
        retained = join_null_safe(candidates, removed_keys, keys, "left_anti")
        rebalanced = retained.unionByName(added).hint("rebalance", *partition_by)
        return cls(
            added,
            removed,
            partitions,
            rewritten=union_all([rebalanced, *unchanged_dfs]),
        )

    def partitions_under(self, value: str) -> list[Partition]:
        """Return the affected partitions whose first column equals ``value``, omitting that column."""
        return [values[1:] for values in self.partitions if values[0] == value]


def _materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a range predicate for Parquet pushdown that covers every value of ``key`` in ``rows``.

    One min/max range is computed per leading byte of the key, so separate numeric ranges do not merge into one.
    """
    first_byte = F.substring(F.col(key).cast("string").cast("binary"), 1, 1)
    key_ranges = (
        rows.dropna(subset=[key])
        .groupBy(first_byte)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_,
        (F.col(key).between(low, high) for _, low, high in key_ranges),
        F.col(key).isNull(),
    )


def _deduplicate_batch(
    batch: DataFrame, keys: Sequence[str], newest_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Materialize a batch and deduplicate it with ``keep_latest``. Known unique rows skip the shuffle."""
    candidates, *unique_dfs = split_duplicate_candidates(materialize(batch), keys)
    return union_all(
        [materialize(keep_latest(candidates, keys, newest_by, **totals)), *unique_dfs]
    )


def plan_merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    partition_by: Sequence[str],
    summed: Sequence[str] = (),
    one_per_key: bool = False,
) -> Merge:
    """Plan an upsert of ``batch`` into ``target``, ordering versions as ``keep_latest`` does.

    ``summed`` columns accumulate across all versions; without them, a stale or duplicate version is a
    no-op. An update can move a row to another partition, so matching scans the key columns of all row
    groups that overlap the batch's key ranges. Full rows are read only from partitions with a match,
    and are shuffled by key only if another version may exist.
    Set ``one_per_key`` only if the batch is already deduplicated to its latest version of each key.
    """
    columns = batch.columns
    target = target.selectExpr(*columns)
    sums = {name: F.sum(name) for name in summed}
    partitions_agg = F.collect_set(F.array(*partition_by))
    build_merge = partial(Merge.of, target, keys=keys, partition_by=partition_by)

    if one_per_key or not should_prefilter(batch):
        latest = batch if one_per_key else keep_latest(batch, keys, newest_by, **sums)
        source, source_metrics = _materialize_with_metrics(
            latest, places=partitions_agg
        )
    else:
        source, source_metrics = (
            _deduplicate_batch(batch, keys, newest_by, **sums),
            None,
        )

    def plan_insert_only() -> Merge:
        return build_merge(
            source,
            source.limit(0),
            (
                source_metrics["places"]
                if source_metrics
                else collect_partitions(source, partition_by)
            ),
        )

    if not target.select(*keys).take(1):
        return plan_insert_only()
    candidates = target.filter(key_range_filter(source, keys[0]))
    use_prefilter = should_prefilter(source)
    if use_prefilter:
        candidates, *_ = split_by_keys(candidates, source.select(*keys))
    matched = join_null_safe(candidates, source.select(*keys), keys, "left_semi")
    matched_partitions = collect_partitions(matched, partition_by)
    if not matched_partitions:
        return plan_insert_only()

    row, old_row = F.struct(*columns), F.col("_old")
    existing_rows = matched.filter(partition_filter(partition_by, matched_partitions))
    deduplicate = keep_latest
    if use_prefilter:
        existing_rows = materialize(existing_rows)
        deduplicate = keep_latest_screened
    all_versions = union_all([existing_rows.withColumn("_old", row), source])
    changes, change_metrics = _materialize_with_metrics(
        deduplicate(all_versions, keys, newest_by, _old=F.max(old_row), **sums).filter(
            ~row.eqNullSafe(old_row)
        ),
        gaining=partitions_agg,
        losing=F.collect_set(
            F.when(
                old_row.isNotNull(), F.array(*(old_row[name] for name in partition_by))
            )
        ),
    )
    removed = changes.filter(old_row.isNotNull()).select("_old.*")
    return build_merge(
        changes.selectExpr(*columns),
        removed,
        change_metrics["gaining"] + change_metrics["losing"],
    )


def plan_replacement(
    target: DataFrame, keys: DataFrame, rows: DataFrame, partition_by: Sequence[str]
) -> Merge:
    """Plan a merge that replaces the target rows for ``keys`` with ``rows``. Keys with no replacement are deleted."""
    target = target.selectExpr(*rows.columns)
    key_cols = keys.columns
    existing_rows = join_null_safe(
        target.filter(key_range_filter(keys, key_cols[0])), keys, key_cols, "left_semi"
    )
    changes = materialize(diff_rows(existing_rows, rows, key_cols))
    added, removed = (
        changes.filter(F.col(side).isNotNull())
        .select(*key_cols, f"{side}.*")
        .selectExpr(*rows.columns)
        for side in ("new", "old")
    )
    return Merge.of(
        target,
        added,
        removed,
        collect_partitions(added.union(removed), partition_by),
        key_cols,
        partition_by,
    )


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row-level changes between two tables that each have one row per key.

    The result contains the keys, ``change_type`` (INSERT, UPDATE or DELETE) and the remaining columns
    as ``old`` and ``new`` structs. Both keys and values are compared with null-safe equality.
    """
    value_cols = [name for name in after.columns if name not in keys]
    old = before.select(
        F.struct(*keys).alias("_key"), F.struct(*value_cols).alias("old")
    )
    new = after.select(
        F.struct(*keys).alias("_key"), F.struct(*value_cols).alias("new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "INSERT")
        .when(F.col("new").isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    changes = old.join(new, "_key", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changes.select("_key.*", change_type.alias("change_type"), "old", "new")
