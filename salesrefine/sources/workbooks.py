"""Read manually maintained xlsx workbooks as a grid of string cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.sources import unpack
from salesrefine.sources.feeds import DISTRIBUTOR
from salesrefine.sources.files import LandedFiles


def filter_workbooks(files: LandedFiles) -> LandedFiles:
    """Return the files with an ``.xlsx`` extension."""
    return files.where(F.col("source_file").endswith(".xlsx"))


def read_sheet_grid(workbooks: LandedFiles) -> DataFrame:
    """Return one row per workbook and sheet row, with its ``row_num`` and the cells in positional columns.

    The row number comes from the sheet itself, so it does not depend on Spark's row ordering.
    Cells beyond the named columns are stored in ``further_cells``. An unreadable workbook yields one
    row with a null ``row_num``.
    """
    rows_df = workbooks.contents().mapInArrow(
        unpack.to_sheet_rows, "source_file string, row_num int, cells array<string>"
    )
    num_columns = len(DISTRIBUTOR.columns)
    return rows_df.select(
        "source_file",
        "row_num",
        *(
            F.get("cells", index).alias(column)
            for index, column in enumerate(DISTRIBUTOR.columns)
        ),
        F.when(
            F.size("cells") > num_columns,
            F.slice("cells", num_columns + 1, F.size("cells")),
        ).alias("further_cells"),
    )
