"""Test reports on synthetic rows against hard-coded expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from salesrefine.analytics.outlets import outlet_history
from salesrefine.analytics.prices import invoice_amount_mismatches
from salesrefine.quality.billing import (
    billing_duplicate_keys,
    billing_null_profile,
    billing_unreadable_values,
)
from salesrefine.quality.completeness import (
    billing_arrival_delays,
    billing_document_gaps,
    billing_landing_volume_alerts,
)
from salesrefine.quality.outlets import orphan_key_repairs
from salesrefine.quality.products import material_sales_status
from salesrefine.sources.feeds import BILLING, CUSTOMER, MATERIAL
from tests.support import LOADED, billing_row, collect_dicts, values, write_tables


def day(offset):
    """Return the date ``offset`` days after 2024-03-01."""
    return date(2024, 3, 1) + timedelta(offset)


def collect_rows(df):
    return values(df, *df.columns)


def test_outage_days_are_flagged_missing_without_suppressing_later_alerts(
    spark, tmp_path
):
    volumes = (
        dict.fromkeys(range(70), 10)
        | dict.fromkeys([2, *range(30, 51)], 0)
        | {8: 4, 52: 4, 53: 5, 60: 21}
    )
    rows = [
        billing_row("D", ingest_date=day(offset))
        for offset, volume in volumes.items()
        for _ in range(volume)
    ]
    alerts_df = billing_landing_volume_alerts(
        spark, write_tables(tmp_path, {BILLING: rows}), through=day(71)
    )
    expected = dict.fromkeys([2, *range(30, 51), 70, 71], "MISSING") | {
        8: "LOW",
        52: "LOW",
        60: "HIGH",
    }
    assert dict(values(alerts_df, "ingest_date", "alert")) == {
        day(offset): alert for offset, alert in expected.items()
    }
    assert {(day(2), 0, None, None, "MISSING"), (day(60), 21, 5, 10, "HIGH")} < set(
        collect_rows(alerts_df)
    )


def test_document_gaps_are_detected_per_number_range_for_given_digit_count(
    spark, tmp_path
):
    doc_numbers = [
        "9000000001",
        " 9000000002",
        "9000000002",
        "9000000004",
        "9000000010",
        "8000000007",
        "101",
        "104",
        "9A",
    ]
    folder = write_tables(tmp_path, {BILLING: list(map(billing_row, doc_numbers))})
    assert collect_rows(billing_document_gaps(spark, folder)) == [
        (9000000003, 9000000003, 1),
        (9000000005, 9000000009, 5),
    ]
    assert collect_rows(billing_document_gaps(spark, folder, digits=3)) == [
        (102, 103, 2)
    ]


def test_arrival_delays_count_each_line_once_by_first_ingest_date(spark, tmp_path):
    arrivals = [
        ("prompt", 1),
        ("resent", 1),
        ("resent", 45),
        ("week", 7),
        ("month", 8),
        ("late", 31),
    ]
    rows = [billing_row(doc, ingest_date=day(delay)) for doc, delay in arrivals] + [
        billing_row("undated", fkdat="")
    ]
    (actual,) = collect_dicts(
        billing_arrival_delays(spark, write_tables(tmp_path, {BILLING: rows}))
    )
    assert actual == {
        "billing_month": day(0),
        "line_count": 5,
        "landed_by_day_1": 2,
        "landed_by_day_7": 3,
        "landed_by_day_30": 4,
        "sent_again_later": 1,
        "days_until_last_send": 45,
    }


def test_orphan_key_is_repaired_only_when_exactly_one_outlet_matches(spark, tmp_path):
    outlets = [{"kunnr": key} for key in ("00012", "AB7", "05", "005")] + [
        {"kunnr": "09", "loevm": "X"}
    ]
    billed_customers = ["12", "12", "ab7", "5", "9", "00012", "unknown", "000"]
    rows = [
        billing_row(f"D{i}", kunnr=customer)
        for i, customer in enumerate(billed_customers)
    ]
    repairs_df = orphan_key_repairs(
        spark, write_tables(tmp_path, {BILLING: rows, CUSTOMER: outlets})
    )
    assert collect_rows(repairs_df) == [
        ("12", "00012", 2, Decimal(20)),
        ("ab7", "AB7", 1, Decimal(10)),
    ]


def test_amounts_must_match_quantity_times_discounted_price_within_tolerance(
    spark, tmp_path
):
    amounts = {
        "right": "270,00",
        "at the limit": "271,00",
        "beyond": "268,99",
        "decimal dot": "270.00",
    }
    pricing_fields = {"fkimg": "3", "zzunitprice": "100,00"}
    rows = [
        billing_row(doc, netwr=amount, zzdiscpct="10", **pricing_fields)
        for doc, amount in amounts.items()
    ]
    rows += [
        billing_row("no discount", netwr="270,00", **pricing_fields),
        billing_row("no price"),
    ]
    mismatches_df = invoice_amount_mismatches(
        spark, write_tables(tmp_path, {BILLING: rows})
    )
    assert values(mismatches_df, "billing_doc", "priced_value", "difference") == [
        ("beyond", 270, Decimal("-1.01")),
        ("decimal dot", 270, 26730),
        ("no discount", 300, -30),
    ]


def test_outlet_history_has_one_row_per_effective_change(spark, tmp_path):
    versions = [
        ("Old", "20200101", ""),
        ("Old", "20200101", ""),
        ("Stale", "20190101", ""),
        ("New", "20200101", ""),
    ]
    load_times = [LOADED + timedelta(offset) for offset in range(5)]
    rows = [
        {
            "kunnr": "C1",
            "name1": name,
            "erdat": created_date,
            "loevm": deletion_flag,
            "ingest_timestamp": load_time,
        }
        for (name, created_date, deletion_flag), load_time in zip(
            [*versions, ("Deleted", "20210101", "X")], load_times
        )
    ]
    history = collect_dicts(
        outlet_history(spark, write_tables(tmp_path, {CUSTOMER: rows})).orderBy(
            "valid_from"
        )
    )
    actual = [
        (row["outlet_name"], row["valid_from"], row["valid_to"]) for row in history
    ]
    assert actual == [
        ("Old", load_times[0], load_times[3]),
        ("New", load_times[3], None),
    ]


def test_products_match_on_zero_padded_keys(spark, tmp_path):
    materials = [{"matnr": key} for key in ("12", "7".zfill(18), "8", "9")]
    rows = [
        billing_row("A", matnr="012"),
        billing_row("B", matnr="7"),
        billing_row("C", matnr="8", fkart="G2"),
    ]
    status_df = material_sales_status(
        spark, write_tables(tmp_path, {BILLING: rows, MATERIAL: materials})
    )
    assert values(
        status_df, "material_code_raw", "sold_under_raw_key", "sold_under_padded_key"
    ) == [
        ("7".zfill(18), True, True),
        ("12", False, True),
        ("8", False, False),
        ("9", False, False),
    ]


@pytest.mark.parametrize("copies", [3, 150])
def test_all_rows_of_most_duplicated_line_are_written_to_findings(
    spark, tmp_path, caplog, copies
):
    folder = write_tables(
        tmp_path,
        {BILLING: [*[billing_row("twice")] * 2, *[billing_row("most")] * copies]},
    )
    with caplog.at_level("INFO", "salesrefine"):
        billing_duplicate_keys(spark, folder)
    assert f"findings.most_repeated_billing_line: rows_written={copies}" in caplog.text
    assert (
        values(spark.table("findings.most_repeated_billing_line"), "billing_doc")
        == ["most"] * copies
    )


def test_profiles_report_undated_lines_and_unparseable_values(spark, tmp_path):
    rows = [
        billing_row("undated", fkdat="1.3.24", mwsbp="#N/A"),
        *[billing_row("thrice", netwr="5-")] * 3,
    ]
    folder = write_tables(tmp_path, {BILLING: rows})
    billing_null_profile(spark, folder)
    assert values(spark.table("findings.undated_invoice_lines"), "billing_doc") == [
        "undated"
    ]
    actual = values(
        billing_unreadable_values(spark, folder),
        "column_name",
        "shape",
        "row_count",
        "example",
    )
    assert actual == [
        ("billing_date", "9.9.99", 1, "1.3.24"),
        ("net_value", "9-", 3, "5-"),
    ]
