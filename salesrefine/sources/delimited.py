"""Parse delimited files whose headers vary between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import pushdown_barrier
from salesrefine.functions.records import split_fields
from salesrefine.functions.text import empty_to_null
from salesrefine.sources.feeds import Feed
from salesrefine.sources.lines import explode_lines, landing_date


def parse_header(header: Column, separator: str) -> Column:
    """Split a header line into unquoted, lowercase field names."""
    return split_fields(F.lower(header), separator)


def _with_header_layout(blocks_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each block's header once to get its field count and the indices of expected and extra fields."""
    names = F.col("names")
    expected_indices = F.transform(
        F.lit(list(feed.fields)),
        lambda name: (F.array_position(names, name) - 1).cast("int"),
    )
    extra_indices = F.array_except(
        F.sequence(F.lit(0), F.size(names) - 1), F.col("bound")
    )

    def make_unique_name(index: Column) -> Column:
        """Suffix a duplicate name with a newline and its position. Headers contain no newlines, so it cannot collide."""
        is_first = F.array_position(names, names[index]) == index + 1
        return F.when(is_first, names[index]).otherwise(
            F.concat_ws("\n", names[index], index + 1)
        )

    return (
        blocks_df.withColumn("names", parse_header(F.col("header"), feed.separator))
        .withColumn("bound", expected_indices)
        .select(
            "source_file",
            landing_date(F.col("source_file")).alias("ingest_date"),
            F.size(names).alias("width"),
            "bound",
            F.map_from_arrays(
                F.transform(extra_indices, make_unique_name), extra_indices
            ).alias("unbound"),
            "body",
        )
    )


def parse_delimited(blocks_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank line into a row of string columns, using the header of its source file.

    Unexpected fields are stored in the ``extra_fields`` map. A line with fewer or more fields than
    its header is mapped from left to right and also preserved in ``rescued_data``, with a
    ``rescue_reason``.
    """
    lines_df = explode_lines(
        _with_header_layout(blocks_df.filter(F.col("header").isNotNull()), feed)
    )
    values = F.col("values")
    header_width = F.col("width")
    extras = F.transform_values(
        "unbound", lambda _, index: empty_to_null(F.get(values, index))
    )
    reason = F.when(F.size(values) < header_width, "TOO_FEW_FIELDS").when(
        F.size(values) > header_width, "TOO_MANY_FIELDS"
    )
    return lines_df.withColumn(
        "values", pushdown_barrier(split_fields(F.col("line"), feed.separator))
    ).select(
        *(
            F.expr(f"nullif(get(values, bound[{i}]), '') AS {column}")
            for i, column in enumerate(feed.columns)
        ),
        F.when(F.size("unbound") > 0, extras).alias("extra_fields"),
        *feed.origin_columns,
        F.when(F.size(values) != header_width, F.col("line")).alias("rescued_data"),
        reason.alias("rescue_reason"),
    )
