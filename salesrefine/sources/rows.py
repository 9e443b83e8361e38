"""Parse a text feed's landed files into raw rows, in batch or streaming mode. Load metadata is added later."""

from pyspark.sql import DataFrame

from salesrefine.sources.delimited import parse_delimited
from salesrefine.sources.documents import parse_orders, parse_weather
from salesrefine.sources.feeds import ORDERS, WEATHER, Feed
from salesrefine.sources.files import LandedFiles
from salesrefine.sources.lines import explode_lines_with_ingest_date


def parse_landed_files(files: LandedFiles, feed: Feed) -> DataFrame:
    """Parse the given files into raw rows using the parser for the feed."""
    if feed is ORDERS:
        return parse_orders(
            explode_lines_with_ingest_date(files.blocks(has_header=False))
        )
    if feed is WEATHER:
        return parse_weather(files.contents())
    return parse_delimited(files.blocks(), feed)
