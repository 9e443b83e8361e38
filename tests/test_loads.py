"""Tests for ingesting landing files from archives and folders. File contents written here are synthetic."""

import gzip
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesrefine.jobs.bronze import load_feed
from salesrefine.quality.landing import landing_header_drift, landing_inventory
from salesrefine.queries import bronze
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import (
    BILLING,
    CALENDAR,
    CUSTOMER,
    DELIMITED_FEEDS,
    DISTRIBUTOR,
    MATERIAL,
    WEATHER,
    Feed,
)
from salesrefine.sources.landing import LandingFolder
from salesrefine.sources.rows import parse_landed_files
from tests import odd_data, plain_readers
from tests.support import (
    read_archived_files,
    assert_same_rows,
    collect_dicts,
    write_landing_files,
    values,
)


@pytest.fixture(scope="module", params=["sample archive", "odd archive", "odd folder"])
def landed(request, tmp_path_factory):
    """Return a landing area and its file contents keyed by path."""
    fixture_name, source_type = request.param.split()
    data_dir = request.getfixturevalue(fixture_name)
    files = read_archived_files(data_dir)
    return (
        write_landing_files(tmp_path_factory.mktemp("landing") / "a [b] c", files)
        if source_type == "folder"
        else data_dir
    ), files


@pytest.mark.parametrize(
    ("query", "feed", "late_fields"),
    [
        (bronze.bronze_billing_load, BILLING, ()),
        (bronze.bronze_customer_load, CUSTOMER, ()),
        (bronze.bronze_material_load, MATERIAL, ()),
        (bronze.bronze_calendar_load, CALENDAR, ("bank_holiday",)),
    ],
)
def test_delimited_load_maps_columns_by_each_file_header(
    spark, landed, query, feed, late_fields
):
    landing, files = landed
    assert_same_rows(
        query(spark, landing),
        plain_readers.parse_delimited_files(files, feed, *late_fields),
    )


def test_orders_load_preserves_raw_values(spark, landed):
    landing, files = landed
    rows = collect_dicts(bronze.bronze_orders_stream_load(spark, landing))
    parsed_rows = [
        row | {"orderlines": plain_readers.parse_json_or_text(row["orderlines"])}
        for row in rows
    ]
    assert_same_rows(parsed_rows, plain_readers.parse_order_rows(files))


def test_weather_load_preserves_nested_observations(spark, landed):
    landing, files = landed
    assert_same_rows(
        bronze.bronze_weather_load(spark, landing),
        plain_readers.parse_weather_rows(files),
    )


def test_inventory_counts_every_file_once(spark, landed):
    landing, files = landed
    sizes_by_folder = defaultdict(list)
    for path, content in files.items():
        sizes_by_folder[path.rpartition("/")[0]].append(len(content))
    expected = [
        (folder, folder.split("/")[0], len(sizes), sum(sizes), sizes.count(0))
        for folder, sizes in sizes_by_folder.items()
    ]
    assert sorted(map(tuple, landing_inventory(spark, landing).collect())) == sorted(
        expected
    )


def test_header_drift_lists_missing_and_extra_fields(spark, landed):
    landing, files = landed
    expected = set()
    for feed in DELIMITED_FEEDS:
        paths_by_header = defaultdict(list)
        for path, text in plain_readers.read_file_texts(files, feed):
            paths_by_header[
                plain_readers.split_lines(text)[0] if text else None
            ].append(path)
        for header, paths in paths_by_header.items():
            header_fields, feed_fields = set(
                plain_readers.parse_delimited_line((header or "").lower(), feed)
            ), set(feed.columns)
            differences = [
                header and "|".join(sorted(names))
                for names in (feed_fields - header_fields, header_fields - feed_fields)
            ]
            expected.add((feed.name, header, len(paths), min(paths), *differences))
    assert set(map(tuple, landing_header_drift(spark, landing).collect())) == expected


def test_rescued_records_report_matches_rows_rescued_on_load(spark, landed):
    landing, files = landed
    expected = Counter()
    for feed in DELIMITED_FEEDS:
        text_by_path = dict(plain_readers.read_file_texts(files, feed))
        for row in plain_readers.parse_delimited_files(files, feed):
            if line := row["rescued_data"]:
                header = plain_readers.split_lines(text_by_path[row["source_file"]])[0]
                has_too_few_fields = len(
                    plain_readers.parse_delimited_line(line, feed)
                ) < len(plain_readers.parse_delimited_line(header, feed))
                expected[
                    feed.name,
                    row["source_file"],
                    "TOO_FEW_FIELDS" if has_too_few_fields else "TOO_MANY_FIELDS",
                    line,
                ] += 1
    for feed_name, rows in (
        ("orders", plain_readers.parse_order_rows(files)),
        ("weather", plain_readers.parse_weather_rows(files)),
    ):
        malformed_rows = (row for row in rows if row["rescued_data"])
        expected.update(
            (feed_name, row["source_file"], "BAD_JSON", row["rescued_data"])
            for row in malformed_rows
        )
    assert (
        Counter(map(tuple, bronze.landing_rescued_records(spark, landing).collect()))
        == expected
    )


def test_workbook_load_preserves_cell_positions_and_reports_corrupt_files(
    warehouse, odd
):
    metrics = load_feed(warehouse, odd, DISTRIBUTOR, Run())
    assert metrics == {
        "rows_written": 7,
        "unreadable_workbooks": ["distributor/broken.xlsx"],
    }
    workbook_df = warehouse.raw(DISTRIBUTOR).read()
    assert values(workbook_df, "row_num", "col_00", "col_01", "col_02", "col_03") == [
        (1, None, "Title", None, None),
        *((row_number, None, None, None, None) for row_number in range(2, 6)),
        (6, " V1", None, "12.0", "94,5%"),
        (7, "7", None, None, None),
    ]
    assert workbook_df.filter("row_num = 6").first().further_cells == [None] * 20 + [
        "1"
    ]


def test_sample_workbook_load_preserves_all_cell_values_and_positions(spark, sample):
    workbook_df = bronze.bronze_distributor_load(spark, sample)
    assert values(workbook_df.filter("row_num = 5"), "col_03") == ["Service %"] * 4
    non_null_cells_df = workbook_df.unpivot(
        ["source_file", "row_num"], DISTRIBUTOR.columns, "column", "text"
    ).dropna()
    assert set(map(tuple, non_null_cells_df.collect())) == set(
        plain_readers.read_workbook_cells(read_archived_files(sample))
    )


def test_audit_reports_load_status_of_every_file(spark, landed):
    landing, files = landed
    rows = [
        row
        for feed in DELIMITED_FEEDS
        for row in plain_readers.parse_delimited_files(files, feed)
    ]
    rows += plain_readers.parse_order_rows(files) + plain_readers.parse_weather_rows(
        files
    )
    row_counts = Counter(row["source_file"] for row in rows)
    rescued_counts = Counter(row["source_file"] for row in rows if row["rescued_data"])
    for path, row_number, *_ in plain_readers.read_workbook_cells(files):
        row_counts[path] = max(row_counts[path], row_number)

    def get_expected_status(path):
        if not re.match(
            r"(billing|customer|material|calendar|orders|weather)/|distributor/.*\.xlsx$",
            path,
        ):
            return "IGNORED"
        is_corrupt = files[path] and (
            path.endswith(".xlsx")
            or plain_readers.decompress_file(path, files[path]) is None
        )
        return "LOADED" if row_counts[path] else "UNREADABLE" if is_corrupt else "EMPTY"

    expected = [
        (
            path,
            len(files[path]),
            row_counts[path],
            row_counts[path],
            rescued_counts[path],
            get_expected_status(path),
        )
        for path in files
    ]
    assert sorted(
        map(tuple, bronze.landing_file_audit(spark, landing).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(("split_bytes", "lines"), [(70_000, 12_000), (7, 60)])
def test_loaded_rows_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, lines
):
    monkeypatch.setattr(
        "salesrefine.sources.files.plan_splits", lambda *_: (split_bytes, 4)
    )
    body = "".join(
        f"{number}|é{number}\r\n" if number % 50 else "VBELN|NETWR\r\n"
        for number in range(1, lines)
    )
    large_csv = f"\ufeffVBELN|NETWR\r\n{body}short".encode()
    gzip_files = {
        "billing/large.csv.gz": gzip.compress(large_csv),
        "billing/large cut.csv.gz": gzip.compress(large_csv * 30)[:-3],
    }
    files = odd_data.files() | gzip_files | {"billing/large.csv": large_csv}
    billing_df = bronze.bronze_billing_load(spark, write_landing_files(tmp_path, files))
    assert_same_rows(billing_df, plain_readers.parse_delimited_files(files, BILLING))


def test_multi_block_file_is_split_across_partitions_without_losing_rows(
    spark, tmp_path
):
    content = "VBELN|ZZPROMO_CODE\n" + "".join(
        f"{number}|{'é' * 500}\n" for number in range(9_000)
    )
    landing = LandingFolder(
        spark, write_landing_files(tmp_path, {"billing/a.csv": content.encode()})
    )
    billing_df = parse_landed_files(landing.files(BILLING), BILLING)
    assert values(billing_df, "vbeln", "zzpromo_code") == sorted(
        ((str(n), "é" * 500) for n in range(9_000)), key=str
    )
    assert billing_df.select(F.spark_partition_id()).distinct().count() > 1


def test_billing_load_overwrites_table_and_preserves_extra_fields(warehouse, tmp_path):
    load_feed(
        warehouse,
        write_landing_files(tmp_path / "one", {"billing/a.csv": b"VBELN\nold"}),
        BILLING,
        Run(),
    )
    run = Run()
    metrics = load_feed(
        warehouse,
        write_landing_files(
            tmp_path / "two", {"billing/b.csv": b"ZZROUTE|VBELN\nR1|new"}
        ),
        BILLING,
        run,
    )
    assert metrics == {"rows_written": 1, "rescued_rows": 0}
    (row,) = collect_dicts(warehouse.raw(BILLING).read())
    assert (row["vbeln"], row["extra_fields"]) == ("new", [("zzroute", "R1")])
    assert (row["batch_id"], row["ingest_timestamp"]) == (run.batch_id, run.started)


def test_appending_adds_new_files_and_new_columns_only_once(warehouse, tmp_path):
    batches = [
        {"calendar/a.csv": b"cal_date\n1"},
        {"calendar/b.csv": b'cal_date,Bank_Holiday,"Note, (old)",source_file\n2,Y,n,s'},
        {},
        {"calendar/c.csv": b"bank_holiday,cal_date\nN,3"},
    ]
    rows_written = [
        load_feed(warehouse, write_landing_files(tmp_path, files), CALENDAR, Run())[
            "rows_written"
        ]
        for files in batches
    ]
    assert rows_written == [1, 1, 0, 1]
    calendar_df = warehouse.raw(CALENDAR).read()
    note_column, renamed_source_column = (
        name for name in calendar_df.columns if name.startswith("field_")
    )
    assert note_column.startswith("field_note_old_")
    assert values(
        calendar_df,
        "cal_date",
        "bank_holiday",
        note_column,
        renamed_source_column,
        "source_file",
    ) == [
        ("1", None, None, None, "calendar/a.csv"),
        ("2", "Y", "n", "s", "calendar/b.csv"),
        ("3", "N", None, None, "calendar/c.csv"),
    ]


def test_weather_schema_evolution_adds_top_level_and_nested_fields(warehouse, tmp_path):
    documents = [
        b'{"stationId": "a", "observations": [{"rain_mm": 1}]}',
        b'{"stationId": "b", "elevationM": 7, "observations": [{"rain_mm": "wet", "uv": 3}]}',
        b'{"stationId": "c", "observations": [{"dew": 0.5, "uv": 4}]}',
    ]
    for index, document in enumerate(documents):
        load_feed(
            warehouse,
            write_landing_files(tmp_path, {f"weather/W/{index}.json": document}),
            WEATHER,
            Run(),
        )
    weather_df = warehouse.raw(WEATHER).read()
    assert values(
        weather_df,
        "stationid",
        "elevationm",
        "observations.rain_mm",
        "observations.uv",
        "observations.dew",
    ) == [
        ("a", None, [1.0], [None], [None]),
        ("b", "7", [None], ["3"], [None]),
        ("c", None, [None], ["4"], ["0.5"]),
    ]


def test_schema_evolution_keeps_all_columns_with_hundreds_of_extra_fields(
    warehouse, tmp_path
):
    extra_fields = ",".join(f"a{index}" for index in range(300))
    files = {
        "calendar/a.csv": f"{extra_fields}\n{extra_fields}".encode(),
        "calendar/b.csv": b"cal_date,bank_holiday\n1,Y",
    }
    for path, content in files.items():
        load_feed(
            warehouse, write_landing_files(tmp_path, {path: content}), CALENDAR, Run()
        )
    calendar_df = warehouse.raw(CALENDAR).read()
    assert values(calendar_df, "bank_holiday", *extra_fields.split(",")) == [
        ("Y", *[None] * 300),
        (None, *extra_fields.split(",")),
    ]


def test_file_with_same_name_is_appended_only_when_content_changes(warehouse, tmp_path):
    rows_written = []
    for customer_lines in (b"C1", b"C1", b"C2", b"C2", b"C1\nC3"):
        landing = write_landing_files(
            tmp_path, {"customer/KNA1.csv": b"KUNNR\n" + customer_lines}
        )
        os.utime(tmp_path / "customer/KNA1.csv", (0, 0))
        rows_written.append(
            load_feed(warehouse, landing, CUSTOMER, Run())["rows_written"]
        )
    assert rows_written == [1, 0, 1, 0, 2]
    assert values(warehouse.raw(CUSTOMER).read(), "kunnr") == ["C1", "C1", "C2", "C3"]


def test_feed_path_overrides_accept_folders_and_single_files(spark, tmp_path):
    files = {
        "erp/sales/july/a.csv": b"VBELN\nD1",
        "erp/shops.csv": b"KUNNR\nC1",
        "erp/x.csv": b"a\n1",
    }
    landing = LandingFolder(
        spark,
        write_landing_files(tmp_path, files),
        {"billing": "erp/sales", "customer": "erp/shops.csv"},
    )
    assert values(bronze.bronze_billing_load(spark, landing), "vbeln") == ["D1"]
    assert values(
        bronze.bronze_customer_load(spark, landing), "kunnr", "source_file"
    ) == [("C1", "erp/shops.csv")]
    headers = values(landing_header_drift(spark, landing), "feed", "header")
    assert headers == [("billing", "VBELN"), ("customer", "KUNNR")]


def test_new_delimited_feed_requires_only_a_feed_definition(warehouse, tmp_path):
    returns_feed = Feed(
        "returns", "raw_returns", {"crate id": "crate_id"}, separator=";"
    )
    load_feed(
        warehouse,
        write_landing_files(tmp_path, {"returns/a.csv": b"Count;Crate ID\n2;K7"}),
        returns_feed,
        Run(),
    )
    assert values(warehouse.raw(returns_feed).read(), "crate_id", "count") == [
        ("K7", "2")
    ]


def test_missing_landing_folder_raises_file_not_found(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing does not exist"):
        load_feed(warehouse, tmp_path / "missing", BILLING, Run())
    assert not warehouse.raw(BILLING).exists()
