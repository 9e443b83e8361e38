"""Decode text files and split them into lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.dates import ISO_DATE, parse_date
from salesrefine.functions.text import has_content

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def landing_date(source_file: Column) -> Column:
    """Parse the date from the path's ``ingest_date=`` partition folder. Return null if missing or invalid."""
    return parse_date(
        F.regexp_extract(source_file, "/ingest_date=([^/]*)/", 1), [ISO_DATE]
    )


def decode_text(content: Column) -> Column:
    """Decode UTF-8 bytes and strip the byte order mark. Invalid bytes become the replacement character."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.substr(
        text, F.when(content.cast("string").startswith(BYTE_ORDER_MARK), 2).otherwise(1)
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def explode_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per non-blank ``line``, without its LF or CRLF ending."""
    lines_df = blocks_df.withColumn("line", F.explode(F.split("body", "\n"))).drop(
        "body"
    )
    return lines_df.filter(has_content(F.col("line"))).withColumn(
        "line", strip_carriage_return(F.col("line"))
    )


def explode_lines_with_ingest_date(blocks_df: DataFrame) -> DataFrame:
    """Explode ``(source_file, body)`` blocks into ``(source_file, ingest_date, line)`` rows."""
    return explode_lines(
        blocks_df.select(
            "source_file",
            landing_date(F.col("source_file")).alias("ingest_date"),
            "body",
        )
    )
