"""Billing completeness checks. These detect missing rows, which no other profile reveals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.dates import month_start
from salesrefine.operators.dedup import count_rows
from salesrefine.operators.ranking import with_global_row_number
from salesrefine.plans.billing import LINE_KEY, typed_lines
from salesrefine.session import materialize
from salesrefine.sources.feeds import BILLING

DOCUMENT_DIGITS = 10
ARRIVAL_DELAY_DAYS = (1, 7, 30)
# Each landing date is compared with this many previous non-empty dates on the same weekday.
BASELINE_WEEKS = 4


def billing_document_gaps(
    spark: SparkSession, source: Source, digits: int = DOCUMENT_DIGITS
) -> DataFrame:
    """Find gaps in the document number sequence within each number range.

    Document numbers have ``digits`` digits, the first of which identifies the number range.
    Uses a gaps-and-islands approach: each number n emits boundaries n and n + 1. Boundaries inside
    a consecutive run occur twice and are dropped, so only the run endpoints need sorting.
    """
    raw_number = F.trim("vbeln")
    number = F.col("number")
    range_size = 10 ** (digits - 1)
    valid_rows = (
        open_sales_data(spark, source)
        .raw(BILLING)
        .filter(raw_number.rlike(rf"^[0-9]{{{digits}}}\z"))
    )
    doc_numbers = valid_rows.select(raw_number.cast("long").alias("number")).distinct()
    boundaries = doc_numbers.select(
        F.explode(F.array(number, number + 1)).alias("mark")
    )
    run_endpoints = count_rows(boundaries, ["mark"], "times").filter(
        F.col("times") == 1
    )
    return (
        with_global_row_number(run_endpoints, ["mark"])
        .groupBy(F.expr("position div 2"))
        .agg(
            F.min("mark").alias("first_missing"),
            (F.max("mark") - 1).alias("last_missing"),
        )
        .filter(
            f"(first_missing - 1) div {range_size} = (last_missing + 1) div {range_size}"
        )
        .selectExpr(
            "first_missing",
            "last_missing",
            "last_missing - first_missing + 1 AS missing_documents",
        )
        .filter(F.col("missing_documents") > 0)
    )


def billing_arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Report first-arrival and redelivery delays per billing month, to show when a month can be considered final."""
    line_delays = (
        typed_lines(open_sales_data(spark, source).raw(BILLING), "ingest_date")
        .groupBy(*LINE_KEY)
        .agg(
            F.min("billing_date").alias("billed"),
            F.datediff(F.min("ingest_date"), F.min("billing_date")).alias(
                "first_delay"
            ),
            F.datediff(F.max("ingest_date"), F.min("billing_date")).alias("last_delay"),
        )
        .dropna(subset=["billed"])
    )
    return line_delays.groupBy(month_start("billed").alias("billing_month")).agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("first_delay") <= days).alias(f"landed_by_day_{days}")
            for days in ARRIVAL_DELAY_DAYS
        ),
        F.count_if(F.col("last_delay") > F.col("first_delay")).alias(
            "sent_again_later"
        ),
        F.max("last_delay").alias("days_until_last_send"),
    )


def billing_landing_volume_alerts(
    spark: SparkSession, source: Source, factor: int = 2, through: date | None = None
) -> DataFrame:
    """Flag days with no rows, or ``factor`` times below the recent minimum or above the maximum for that weekday.

    Empty days are always MISSING and are excluded from the baseline, so a long outage cannot suppress alerts.
    Days are checked from the first landing date to the last; pass ``through`` to detect an ongoing outage.
    """
    daily_counts = materialize(
        count_rows(
            open_sales_data(spark, source).raw(BILLING), ["ingest_date"], "row_count"
        )
    )
    end_date = F.greatest(F.max("ingest_date"), F.lit(through).cast("date"))
    epoch_days = F.sequence(F.unix_date(F.min("ingest_date")), F.unix_date(end_date))
    date_spine = daily_counts.agg(
        F.explode(F.transform(epoch_days, F.date_from_unix_date)).alias("ingest_date")
    )
    count = F.col("row_count")
    recent_min = F.col("recent_least")
    recent_max = F.col("recent_most")
    weekday_window = Window.partitionBy(F.weekday("ingest_date")).orderBy("ingest_date")
    previous_counts = F.collect_list(count).over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    alert = (
        F.when(count == 0, "MISSING")
        .when(count * factor < recent_min, "LOW")
        .when(count > recent_max * factor, "HIGH")
    )
    return (
        date_spine.join(daily_counts, "ingest_date", "left")
        .withColumn("recent", F.slice(F.reverse(previous_counts), 1, BASELINE_WEEKS))
        .fillna(0)
        .withColumns(
            {
                "recent_least": F.array_min("recent"),
                "recent_most": F.array_max("recent"),
            }
        )
        .select("ingest_date", count, recent_min, recent_max, alert.alias("alert"))
        .dropna(subset=["alert"])
    )
