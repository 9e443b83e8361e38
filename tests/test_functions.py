"""Tests for the cleaning functions on valid, blank, malformed and boundary inputs. All test data is synthetic."""

import csv
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesrefine.functions import dates, numbers, records, text
from salesrefine.plans.billing import is_test_row
from salesrefine.plans.customers import standard_region
from salesrefine.plans.sales import orphan_reason
from tests.support import collect_dicts

MARCH_1 = date(2024, 3, 1)
MORNING = datetime(2024, 3, 1, 4, 30, tzinfo=UTC)


def unreadable(*invalid_texts):
    return dict.fromkeys([*invalid_texts, "", " ", None])


CASES = {
    "date": (
        dates.parse_date,
        {
            "20240301": MARCH_1,
            "01.03.2024": MARCH_1,
            "2024-03-01": MARCH_1,
            "29.02.2024": date(2024, 2, 29),
        }
        | unreadable(
            "1.3.2024",
            " 20240301",
            "20240301\n",
            "20230229",
            "00000101",
            "2024-03-01 10:00",
            "01/03/2024",
        ),
    ),
    "date with slashes": (
        lambda column: dates.parse_date(column, [dates.SLASH_DATE]),
        {"01/03/2024": MARCH_1} | unreadable("2024-03-01", "13/13/2024"),
    ),
    "instant": (
        lambda column: dates.parse_iso_timestamp(column, "+05:30"),
        {
            "2024-03-01T10:00:00": MORNING,
            "2024-03-01 04:30:00Z": MORNING,
            "2024-03-01T01:30:00-03:00": MORNING,
            "2024-03-01T10:00:00.99999999999": MORNING.replace(microsecond=999_999),
        }
        | unreadable(
            "2024-03-01",
            "2024-03-01T10:00",
            "2024-03-01T23:59:60Z",
            "2024-03-01T10:00:00+05:75",
            "now",
        ),
    ),
    "comma number": (
        lambda column: numbers.parse_comma_decimal(column, 8, 2),
        {
            "5.602,68": Decimal("5602.68"),
            "5602.68": Decimal(560268),
            " -1.000,505 ": Decimal("-1000.51"),
            "+,5": Decimal("0.5"),
            "0" * 50 + "1," + "5" * 50: Decimal("1.56"),
            "999999,994": Decimal("999999.99"),
        }
        | unreadable("999999,995", "1,0,0", "5-", "1e3", "- 5", "-", ",", "NaN"),
    ),
    "whole number": (
        numbers.parse_whole_number,
        {" +12 ": 12, "-2147483648": -(2**31), "0" * 30 + "7": 7}
        | unreadable("2147483648", "1.0", "330ml", "\t1"),
    ),
    "percent": (
        numbers.parse_percent,
        {
            "88,30000305175781%": Decimal("0.8830"),
            "100%": Decimal(1),
            "93.005": Decimal("0.9301"),
        }
        | unreadable("1000%", "n/a", "%"),
    ),
    "flag": (
        text.parse_flag,
        dict.fromkeys(("yes", " Y ", "True", "1"), True)
        | dict.fromkeys(("NO", "n", "false", "0"), False)
        | unreadable("maybe", "01"),
    ),
    "padded key": (
        lambda column: text.zero_padded(column, 4),
        {" 12 ": "0012", "A7": "00A7", "12345": "12345", "": "0000", None: None},
    ),
    "shape": (
        text.shape_of,
        {" 1.234,5x": " 9.999,9A", "é٣": "é٣", "": "", None: None},
    ),
    "region": (
        standard_region,
        {
            " uwa ": "Uva",
            "N. Western": "North Western",
            "WESTERN PROV.": "Western",
            "Else ": "Else",
            None: None,
        },
    ),
    "orphan reason": (
        orphan_reason,
        {
            None: "NULL_CUSTOMER_ID",
            "0000000000": "PLACEHOLDER_CUSTOMER_ID",
            "#": "INVALID_CUSTOMER_ID",
            "": "CUSTOMER_NOT_IN_MASTER_DATA",
        },
    ),
    "json fields": (
        lambda column: records.json_fields(column, lower_keys=True),
        {
            '{"A": 1.50, "b": "1.50", "c": [1, {"d": null}]}': [
                ("a", "1.50"),
                ("b", "1.50"),
                ("c", '[1,{"d":null}]'),
            ],
            '{"a": 1, "A": 2, "a": null}': [("a", "2")],
            "{}": [],
        }
        | unreadable(
            "{} {}", "{}]", '{}],"seal":0}', '{"a": 01}', '{"a": 1,}', "[]", '"{}"'
        ),
    ),
}


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return {
        row["text"]: row["value"]
        for row in collect_dicts(df.withColumn("value", function(F.col("text"))))
    }


@pytest.mark.parametrize("name", CASES)
def test_cleaning_function_returns_expected_values(shuffling_spark, name):
    function, expected = CASES[name]
    assert apply_to_texts(shuffling_spark, function, list(expected)) == expected


def test_parse_money_ignores_dots_in_all_short_inputs(spark):
    def parse_expected(raw_text):
        try:
            return Decimal(raw_text.replace(".", "").replace(",", ".")).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        except InvalidOperation:
            return None

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("5., -", repeat=length)
    ]
    assert apply_to_texts(spark, numbers.parse_money, texts) == {
        raw_text: parse_expected(raw_text) for raw_text in texts
    }


def test_split_fields_matches_csv_reader(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    lines.append('"' + 'long ""text"", ' * 20_000 + '",end')
    csv.field_size_limit(1 << 20)
    actual = apply_to_texts(spark, lambda line: records.split_fields(line, ","), lines)
    assert actual == {line: next(csv.reader([line])) for line in lines}


def test_very_long_or_deeply_nested_json_does_not_fail_job(spark):
    size = 50_000
    long_json = '{"a": 1.50, "b": "' + '\\"7' * size + '", "c": [' + "2," * size + "2]}"
    nested_json = '{"a": ' + "[" * size + "]" * size + "}"
    expected = {
        long_json: [("a", "1.50"), ("b", '"7' * size), ("c", "[" + "2," * size + "2]")],
        nested_json: None,
    }
    assert apply_to_texts(spark, records.json_fields, list(expected)) == expected


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    randint = random.Random(0).randint
    pairs = [
        (1, 200),
        (-1, 200),
        (1, -200),
        (49_999_999_999, 10**13),
        (10**20 + 1, 3),
        (0, 5),
        (5, 0),
    ]
    pairs += [(randint(-999, 999), randint(-40, 40)) for _ in range(300)]
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(25,2), b decimal(35,2)",
    )
    for numerator, denominator, ratio in df.withColumn(
        "ratio", numbers.rounded_ratio(df.a, df.b, 25)
    ).collect():
        if denominator:
            exact = Fraction(numerator) / Fraction(denominator)
            assert ratio * 100 == int(exact * 100 + Fraction(1 if exact > 0 else -1, 2))
        else:
            assert ratio is None


def test_is_test_row_requires_both_markers_and_treats_nulls_as_matches(spark):
    expected = {
        ("ZZTEST0001", 9999): True,
        ("ZZTEST0001", 1): False,
        ("ZZTEST0001", None): True,
        ("C1", 9999): False,
        ("C1", None): False,
        (None, 9999): True,
        (None, 1): False,
        (None, None): True,
    }
    df = spark.createDataFrame(list(expected), "customer_id string, quantity int")
    assert {
        row[:2]: row[2] for row in df.select("*", is_test_row()).collect()
    } == expected
