"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salesrefine.operators import sizing
from salesrefine.quality import sketches
from salesrefine.sources.feeds import BILLING, CUSTOMER
from tests.support import billing_row, run_sql_definition, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write data whose cardinality far exceeds sketch capacity, with a few keys near the heavy-hitter threshold."""
    customer_ids = ["hot"] * 15_000 + [None] * 500 + ["heavy"] * 500 + ["light"] * 249
    customer_ids += map(str, range(50_000 - len(customer_ids)))
    rows = [
        billing_row(
            str(i),
            kunnr=customer_ids[i * 7_919 % 50_000],
            netwr=str(i**2),
            fkdat=f"20240{i % 3 + 1}01",
        )
        for i in range(50_000)
    ]
    customer_rows = [{"kunnr": customer_id} for customer_id in set(customer_ids)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), {BILLING: rows, CUSTOMER: customer_rows}
    )


@pytest.fixture(params=["crowded", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def several_lots(monkeypatch):
    """Force the second merge stage to combine multiple sketches, as it would for a large input."""
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    monkeypatch.setattr(sizing, "TINY_INPUT_BYTES", 0)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_cardinalities(spark, folder):
    table = pq.read_table(BILLING.export_path(folder))
    estimates = {
        row.column_name: row[1:]
        for row in sketches.approx_billing_cardinalities(spark, folder).collect()
    }
    non_null_values = {name: table[name].drop_null() for name in BILLING.columns}
    assert estimates == {
        name: (len(column), approx_estimate(len(column.unique())))
        for name, column in non_null_values.items()
    }


def test_active_outlets(spark, folder):
    customers_by_group = defaultdict(list)
    for line in run_sql_definition(
        "silver_resolve_unknown",
        folder,
        "SELECT customer_id, billing_date, plant FROM result",
    ):
        if line["customer_id"] != "UNKNOWN" and line["billing_date"]:
            month = line["billing_date"].replace(day=1)
            for group in (
                ("plant_month", month, line["plant"]),
                ("month", month, None),
                ("total", None, None),
            ):
                customers_by_group[group].append(line["customer_id"])
    estimates = {
        row[:3]: row[3:]
        for row in sketches.approx_active_outlets(spark, folder).collect()
    }
    assert estimates == {
        group: (len(ids), approx_estimate(len(set(ids))))
        for group, ids in customers_by_group.items()
    }


def test_quantiles(spark, folder):
    amounts_sql = "SELECT order_channel, list(net_value) AS amounts FROM result WHERE net_value IS NOT NULL GROUP BY 1"
    amounts_by_channel = {
        row["order_channel"]: sorted(row["amounts"])
        for row in run_sql_definition("silver_fact_billing", folder, amounts_sql)
    }
    estimates = sketches.approx_net_value_quantiles(spark, folder).collect()
    assert len(estimates) == len(amounts_by_channel)
    for row in estimates:
        amounts = amounts_by_channel[row.order_channel]
        assert (row.line_count, row.min_value, row.max_value) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.005 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_keys(spark, folder):
    lines = run_sql_definition(
        "billing_typed_lines",
        folder,
        f"SELECT {', '.join(sketches.JOIN_KEYS)} FROM result",
    )
    exact_counts = Counter(item for line in lines for item in line.items())
    estimates = {
        row[:2]: row for row in sketches.approx_heavy_join_keys(spark, folder).collect()
    }
    assert all(
        key in estimates
        for key, count in exact_counts.items()
        if count >= 0.01 * len(lines)
    )
    for key, row in estimates.items():
        assert exact_counts[key] >= 0.005 * len(lines)
        assert (row.approx_rows, row.total_rows) == (
            pytest.approx(exact_counts[key], abs=0.0025 * len(lines)),
            len(lines),
        )
