"""Build the date dimension from the holiday calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import alias_columns
from salesrefine.functions.dates import ISO_DATE, SLASH_DATE, parse_date
from salesrefine.functions.text import parse_flag

# Dimension flags mapped to their yes/no source fields. A poya day is a full-moon holiday.
FLAG_FIELDS = {
    "is_public_holiday": "public_holiday",
    "is_poya_day": "poya_day",
    "is_dry_day": "liquor_sales_prohibited",
}


def date_dimension(raw: DataFrame) -> DataFrame:
    """Parse calendar rows into typed columns. Dates may be null, duplicated or have conflicting flags."""
    calendar_date = parse_date(F.col("cal_date"), [ISO_DATE, SLASH_DATE])
    flags = {flag: parse_flag(F.col(field)) for flag, field in FLAG_FIELDS.items()}
    return raw.select(calendar_date.alias("calendar_date"), *alias_columns(flags))


def with_dry_day_flag(df: DataFrame, dates: DataFrame, date_column: str) -> DataFrame:
    """Add ``is_dry_day``: whether any calendar row prohibits liquor sales on the date in ``date_column``.

    Dry days are broadcast. Four-digit years limit them to 3.7 million dates, regardless of input size.
    """
    dry_days = (
        dates.filter("is_dry_day")
        .select(F.col("calendar_date").alias(date_column), "is_dry_day")
        .distinct()
    )
    return df.join(F.broadcast(dry_days), date_column, "left").withColumn(
        "is_dry_day", F.col("is_dry_day").isNotNull()
    )
