"""Build the distributor dimension from the cell grid of manually maintained workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import alias_columns
from salesrefine.functions.dates import SLASH_DATE, parse_date
from salesrefine.functions.numbers import parse_percent, parse_whole_number
from salesrefine.operators.dedup import keep_latest
from salesrefine.sources.feeds import DISTRIBUTOR

# Sheet layout: the header row number and the prefixes of total and footer rows.
HEADER_ROW = 5
TOTAL_PREFIX, FOOTER_PREFIX = "TOTAL", "Source:"


def sheet_headers(grid: DataFrame) -> DataFrame:
    """Return each workbook's trimmed header. Cells are read by position, so only the header reveals a moved column."""
    cells = alias_columns({column: F.trim(column) for column in DISTRIBUTOR.columns})
    return grid.filter(F.col("row_num") == HEADER_ROW).select("source_file", *cells)


def distributor_dimension(grid: DataFrame) -> DataFrame:
    """Parse the sheets' data rows into typed columns, skipping titles, blanks, totals and footers."""
    code = F.col("col_00")
    is_data = (
        (code != "") & ~code.startswith(TOTAL_PREFIX) & ~code.startswith(FOOTER_PREFIX)
    )
    columns = {
        "distributor_code": F.trim(code),
        "region": F.trim("col_01"),
        "fleet_size": parse_whole_number(F.col("col_02")),
        "service_level_pct": parse_percent(F.col("col_03")),
        "contract_signed_date": parse_date(F.col("col_04"), [SLASH_DATE]),
        "notes": F.trim("col_05"),
    }
    return grid.filter((F.col("row_num") > HEADER_ROW) & is_data).select(
        "source_file", "row_num", *alias_columns(columns)
    )


def current_distributors(distributors: DataFrame) -> DataFrame:
    """Deduplicate by distributor code, keeping the last row by source file and row number."""
    return keep_latest(distributors, ["distributor_code"], ["source_file", "row_num"])
