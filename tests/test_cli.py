"""Test the CLI using the shared test Spark session."""

from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from salesrefine.cli import main
from salesrefine.warehouse import Warehouse
from tests import odd_data
from tests.support import write_landing_files, values


def test_builds_updates_and_queries_warehouse(spark, odd, tmp_path, capsys):
    def run_cli(*command):
        schema_args = (
            f"--{layer}=cli_{layer}" for layer in ("bronze", "silver", "gold")
        )
        return main([*schema_args, f"--location={tmp_path / 'ware house'}", *command])

    landing = write_landing_files(tmp_path / "landing", odd_data.files())
    assert run_cli("unused-folders") == 1
    assert run_cli("run", landing, "--expect-silver=3") == 1
    assert not spark.catalog.tableExists("cli_gold.fact_sales_daily")
    assert run_cli("gold") == 1
    assert run_cli("silver", "--expect-silver=2") == 0
    assert run_cli("gold", "--expect-gold=2", "--business-names") == 0

    header = b"VBELN|POSNR|FKART|FKDAT|KUNNR|FKIMG|NETWR\n"
    new_files = {
        "billing/ingest_date=2025-07-31/too early.csv": header
        + b"N8|10|F2|20250731|NEW|1|1,00",
        "billing/ingest_date=2025-08-01/a.csv": header
        + b"N9|10|F2|20250801|NEWER|1|1,00",
        "customer/c.csv": b"KUNNR\nNEWER",
    }
    write_landing_files(tmp_path / "landing", new_files)
    assert run_cli("merge-billing", landing, "--since=2025-08-01") == 0
    assert values(spark.table("cli_gold.fact_sales_daily"), "outlet_id") == [
        "NEW",
        "UNKNOWN",
        "X1",
    ]
    assert run_cli("update-outlets", landing) == 0
    assert (
        run_cli("query", "daily_sales_by_customer", f"--output={tmp_path / 'result'}")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "customer_id") == [
        "NEW",
        "NEWER",
        "X1",
    ]

    assert (
        run_cli("stream", "load-quality", odd, "--exports", "--batch-bytes=1000000")
        == 0
    )
    assert (
        run_cli("stream", "order-states", landing)
        == run_cli("stream", "plant-sales", landing)
        == 0
    )
    assert values(spark.table("cli_silver.order_states"), "orderid", "sends") == [
        ("O0", 2),
        (None, 1),
    ]
    assert values(spark.table("cli_gold.plant_sales_daily"), "line_count") == [1, 1, 2]
    assert run_cli("audit", landing, "--enforce") == 1
    assert run_cli("drop", "cli_gold.dim_date") == 0 and not spark.catalog.tableExists(
        "cli_gold.dim_date"
    )
    assert run_cli("--rows=1", "tables") == 0
    assert "cli_gold.billing_load_quality" in capsys.readouterr().out

    assert run_cli("unused-folders") == 0
    unused_folders = [
        Path(urlsplit(line).path) for line in capsys.readouterr().out.splitlines()
    ]
    tables = Warehouse(spark, "cli_bronze", "cli_silver", "cli_gold").tables()
    active_files = [
        Path(unquote(urlsplit(uri).path))
        for table in tables
        for uri in table.read().inputFiles()
    ]
    assert any(folder.parent.name == "dim_outlet" for folder in unused_folders)
    assert not any(
        folder in file.parents for folder in unused_folders for file in active_files
    )
    protected_names = {
        "layout",
        "arrivals",
        *(value for table in tables for value in table.properties().values()),
    }
    assert any("checkpoint" in name for name in protected_names) and not any(
        folder.name in protected_names for folder in unused_folders
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "billing_cleaning_funnel\n    Account for every raw billing row"
        in capsys.readouterr().out
    )
