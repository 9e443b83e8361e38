"""Keeping built tables up to date by rewriting only the partitions that new or withdrawn rows touch.

A job that changes several tables writes and checks them all before it publishes any, and publishes last the
ones from which it works out what to do. After a stop it therefore finds the same work again, and redoing the
finished part changes nothing.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.expectations import expect_rows_after
from salesrefine.functions.columns import alias_columns
from salesrefine.jobs.gold import publish_staged_sales
from salesrefine.jobs.silver import stage_resolution
from salesrefine.operators.dedup import keep_latest
from salesrefine.operators.joins import join_null_safe
from salesrefine.operators.merge import (
    Merge,
    Partition,
    plan_merge,
    plan_replacement,
    diff_rows,
)
from salesrefine.operators.unions import union_with_labels, union_all
from salesrefine.plans import billing
from salesrefine.plans.billing import (
    CREDIT_MEMO,
    INVOICE,
    LINE_KEY,
    VERSION_COLUMNS,
    filter_by_route,
    typed_lines,
)
from salesrefine.plans.customers import clean_customers, outlet_dimension
from salesrefine.plans.sales import daily_sales, flag_known_customers, resolve_customers
from salesrefine.session import materialize
from salesrefine.sinks.lineage import LOAD_AUDIT_COLUMNS, TRANSFORM_AUDIT_COLUMNS, Run
from salesrefine.sinks.tables import Staged
from salesrefine.warehouse import Warehouse

# The rows that the main table of a layer (``bronze``, ``silver`` or ``gold``) must have after a job.
ExpectedRows = Mapping[str, int | None] | None
# Runs the jobs that find the days whose sales an update has changed.
DayComparison = Callable[[], DataFrame]


@dataclass(frozen=True)
class BillingChanges:
    """What an update changed: invoice lines as ``row_changes`` gives them, and the days whose sales differ."""

    invoice_lines: DataFrame
    compare_days: DayComparison | None

    @cached_property
    def restated_days(self) -> DataFrame | None:
        """The days that differ, with their rows and net value before and after; none without daily sales.

        Finding them reads the old and the new sales of every restated day, so it waits until they are asked for.
        """
        return self.compare_days() if self.compare_days else None


def _changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The totals of the days whose sales differ. Rows are compared one by one only on days whose checksums agree."""
    sides = {
        "before": before.drop(*TRANSFORM_AUDIT_COLUMNS),
        "after": after.drop(*TRANSFORM_AUDIT_COLUMNS),
    }
    both = union_with_labels("side", sides)
    columns = sides["after"].columns
    day = ["billing_date"]
    is_in = {side: F.col("side") == side for side in sides}
    rows = {f"rows_{side}": F.count_if(is_in[side]) for side in sides}
    values = {
        f"net_value_{side}": F.sum(F.when(is_in[side], F.col("total_net_value")))
        for side in sides
    }
    differs = (F.bit_xor(F.xxhash64(*columns)) != 0).alias("differs")
    totals = materialize(both.groupBy(*day).agg(*alias_columns(rows | values), differs))
    doubtful = totals.filter(~F.col("differs"))
    compared = join_null_safe(
        both, F.broadcast(doubtful.select(*day)), day, "left_semi"
    )
    unpaired = (
        compared.groupBy(*columns)
        .count()
        .filter(F.col("count") == 1)
        .select(*day)
        .distinct()
    )
    return (
        totals.filter("differs")
        .union(join_null_safe(doubtful, unpaired, day, "left_semi"))
        .drop("differs")
    )


def _stage_daily_sales_update(
    warehouse: Warehouse,
    resolved: DataFrame,
    changed: DataFrame,
    periods: Collection[Partition],
    run: Run,
) -> tuple[Staged, DayComparison]:
    """Add up again the days on which ``changed`` lines lie, given all ``resolved`` lines of their ``periods``.

    Other days keep their rows and stamps. The comparison gives the same days however late it is run.
    """
    day = ["billing_date"]
    # At most 31 dates for each of the periods.
    days = F.broadcast(changed.select(*day).distinct())

    def on_days(rows: DataFrame) -> DataFrame:
        return join_null_safe(rows, days, day, "left_semi")

    stored = warehouse.daily_sales.placed(warehouse.daily_sales.snapshot(periods))
    restated = run.transformed(daily_sales(on_days(resolved)))
    staged = warehouse.daily_sales.stage(
        union_all([join_null_safe(stored, days, day, "left_anti"), restated])
    )
    return staged, lambda: materialize(
        _changed_days(on_days(stored), on_days(staged.read()))
    )


def _get_releasable_lines(warehouse: Warehouse) -> DataFrame:
    """The quarantined lines whose customer has become an outlet."""
    marked = flag_known_customers(
        warehouse.quarantine.read(), warehouse.dim_outlet.read()
    )
    return materialize(marked.filter("is_known").drop("is_known"))


def _read_invoices_for_periods(
    warehouse: Warehouse, periods: Collection[Partition]
) -> DataFrame:
    return filter_by_route(warehouse.billing_lines.during(periods), INVOICE)


def _publish_invoices(
    warehouse: Warehouse,
    invoices: Staged,
    quarantine: Staged | None,
    changed: DataFrame,
    periods: Collection[Partition],
    run: Run,
    expected: Mapping[str, int | None],
) -> DayComparison | None:
    """Replace some periods of the invoices, of any daily sales and, last, of any quarantine."""
    expect_rows_after(
        "silver", expected.get("silver"), warehouse.invoices, invoices, periods
    )
    compare_days = None
    if warehouse.daily_sales.exists():
        resolved = (
            invoices.read()
            if quarantine
            else resolve_customers(invoices.read(), warehouse.dim_outlet.read())
        )
        sales, compare_days = _stage_daily_sales_update(
            warehouse, resolved, changed, periods, run
        )
        publish_staged_sales(warehouse, sales, periods, expected.get("gold"))
    warehouse.invoices.publish(invoices, periods)
    if quarantine:
        warehouse.quarantine.publish(quarantine, periods)
    return compare_days


def _apply_billing_merge(
    warehouse: Warehouse, merge: Merge, run: Run, expected: ExpectedRows
) -> BillingChanges:
    """Carry a change of the latest lines into the facts, along with any lines that can leave quarantine."""
    staged = warehouse.billing_lines.stage(
        merge.rewritten,
        rebalance=False,
        **billing.route_counts(),
        invoice_value=billing.invoice_value(),
    )
    periods = set(merge.partitions_under(INVOICE))
    quarantine = None
    invoices = staged.branch(INVOICE, rows_written=staged.metrics["invoices"])
    removed, added = (
        filter_by_route(rows, INVOICE).drop(*LOAD_AUDIT_COLUMNS)
        for rows in (merge.removed, merge.added)
    )
    changed = removed.union(added)

    if warehouse.quarantine.exists():
        released = _get_releasable_lines(warehouse)
        others = set(warehouse.quarantine.periods_of(released)) - periods
        billed = union_all(
            [invoices.read(), _read_invoices_for_periods(warehouse, others)]
        )
        quarantine, invoices = stage_resolution(
            warehouse, billed, run, None if others else staged.metrics
        )
        periods = periods | others
        changed = union_all([changed, released])
        removed, added = (
            resolve_customers(rows, warehouse.dim_outlet.read())
            for rows in (removed, added)
        )
    compare_days = _publish_invoices(
        warehouse, invoices, quarantine, changed, periods, run, expected or {}
    )
    warehouse.credit_memos.publish(
        staged.branch(CREDIT_MEMO), merge.partitions_under(CREDIT_MEMO)
    )
    warehouse.billing_lines.publish(staged, merge.partitions)
    return BillingChanges(diff_rows(removed, added, LINE_KEY), compare_days)


def merge_billing(
    warehouse: Warehouse, raw: DataFrame, run: Run, expected: ExpectedRows = None
) -> BillingChanges:
    """Merge new, corrected and resent billing rows into the stored facts, as if these were rebuilt from all rows.

    Rows are compared with the latest lines of all routes, so a stale resend cannot revive a line that
    is no longer a sale. If the warehouse has a quarantine, the merged invoices are resolved; if it has
    daily sales, the affected days are restated. A missed ``expected`` count changes no table.
    """
    lines = warehouse.billing_lines
    batch = lines.placed(billing.deduplicate_lines(*billing.split_typed_lines(raw)))
    merge = plan_merge(
        lines.read(),
        batch,
        LINE_KEY,
        VERSION_COLUMNS,
        lines.partition_by,
        one_per_key=True,
    )
    return _apply_billing_merge(warehouse, merge, run, expected)


def recompute_billing(
    warehouse: Warehouse,
    touched: DataFrame,
    raw: DataFrame,
    run: Run,
    expected: ExpectedRows = None,
) -> BillingChanges:
    """Work out anew, from all ``raw`` rows, the lines that the raw rows in ``touched`` name.

    Unlike a merge this can take versions back, for which it has to search the keys of all raw rows.
    """
    lines = warehouse.billing_lines
    keys = materialize(billing.with_line_key(touched).select(*LINE_KEY).distinct())
    versions = join_null_safe(
        billing.with_line_key(raw), keys, LINE_KEY, "left_semi"
    ).drop(*LINE_KEY)
    latest = lines.placed(billing.deduplicate_lines(typed_lines(versions)))
    return _apply_billing_merge(
        warehouse,
        plan_replacement(lines.read(), keys, latest, lines.partition_by),
        run,
        expected,
    )


def upsert_outlets(warehouse: Warehouse, raw: DataFrame, run: Run) -> DataFrame:
    """Apply customer rows that arrived after those behind the stored dimension; return its ``row_changes``.

    A row replaces the stored one unless its ``created_date`` is older. Deleted rows remove nothing,
    and outlets that do not change keep their stamps.
    """
    key = ["outlet_id"]
    stored = warehouse.dim_outlet.read()
    incoming = materialize(outlet_dimension(clean_customers(raw)))
    rivals = join_null_safe(
        stored.select(*incoming.columns), incoming.select(*key), key, "left_semi"
    )
    contest = rivals.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    winners = keep_latest(contest, key, ["created_date", "is_new"]).drop("is_new")
    changes = materialize(diff_rows(rivals, winners, key))
    unchanged = join_null_safe(stored, changes.select(*key), key, "left_anti")
    warehouse.dim_outlet.replace(
        unchanged.unionByName(run.transformed(changes.select(*key, "new.*")))
    )
    return changes


def release_quarantine(warehouse: Warehouse, run: Run) -> DataFrame:
    """Give quarantined lines their customer back if it has become an outlet; return the released lines.

    Their periods are resolved again, which also checks that net value is preserved.
    """
    released = _get_releasable_lines(warehouse)
    if periods := warehouse.quarantine.periods_of(released):
        quarantine, invoices = stage_resolution(
            warehouse, _read_invoices_for_periods(warehouse, periods), run
        )
        _publish_invoices(warehouse, invoices, quarantine, released, periods, run, {})
    return released
