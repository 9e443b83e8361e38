"""The landed files read one by one with Python's own parsers, to compare the loads with."""

import csv
import gzip
import html
import io
import json
import re
import zipfile
import zlib
from datetime import date

from salesrefine.sources.feeds import DISTRIBUTOR, OBSERVATION_TYPES, ORDERS, WEATHER


def decompress_file(path, content):
    """A file's bytes, gunzipped if it is named so; None if that fails."""
    try:
        return gzip.decompress(content) if path.endswith(".gz") else content
    except (OSError, EOFError, zlib.error):
        return None


def read_file_texts(files, feed):
    """``(path, text)`` for a feed's files; an unreadable file has no text."""
    for path, content in files.items():
        if path.startswith(f"{feed.name}/"):
            yield path, (decompress_file(path, content) or b"").decode(
                "utf-8-sig", "replace"
            )


def read_workbook_cells(files):
    """``(path, row, column, text)`` for the filled cells that name their address, found by patterns in the XML."""
    for path, content in files.items():
        if path.startswith("distributor/") and zipfile.is_zipfile(io.BytesIO(content)):
            book = zipfile.ZipFile(io.BytesIO(content))
            xml = "".join(book.read(name).decode() for name in book.namelist())
            shared = re.findall("<si>(.*?)</si>", xml, re.DOTALL)
            for letter, row, kind, inner in re.findall(
                r'<c r="([A-G])(\d+)"([^>/]*)>(.*?)</c>', xml, re.DOTALL
            ):
                inner = (
                    shared[int(re.sub("<.*?>", "", inner))]
                    if 't="s"' in kind
                    else inner
                )
                if text := html.unescape(re.sub("<.*?>", "", inner)):
                    yield path, int(row), DISTRIBUTOR.fields[letter], text


def split_lines(text):
    return [line.removesuffix("\r") for line in text.split("\n")]


def parse_delimited_line(line, feed):
    return next(csv.reader([line], delimiter=feed.separator))


def _place(path, feed):
    try:
        day = date.fromisoformat(re.search(r"/ingest_date=(\d{4}-\d\d-\d\d)/", path)[1])
    except (TypeError, ValueError):
        day = None
    return {"source_file": path, **({"ingest_date": day} if feed.dated else {})}


def parse_delimited_files(files, feed, *late_fields):
    rows = []
    for path, text in read_file_texts(files, feed):
        header, *lines = split_lines(text)
        for line in filter(str.strip, lines):
            names = parse_delimited_line(header.lower(), feed)
            found = parse_delimited_line(line, feed)
            record = dict(zip(names, found))
            fields = {
                name: record.get(name) or None for name in (*feed.columns, *late_fields)
            }
            rows.append(
                fields
                | _place(path, feed)
                | {"rescued_data": line if len(found) != len(names) else None}
            )
    return rows


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json_object(text, **options):
    try:
        value = json.loads(text, parse_constant=_reject_json_constant, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_json_or_text(value):
    """The parsed value if it is JSON text, so that spelling plays no part in a comparison."""
    try:
        return json.loads(value)
    except (TypeError, ValueError):
        return value


def parse_order_records(files):
    """``(place, line, record)`` per line, with lower-cased keys and numbers as written; no record for bad JSON."""
    for path, text in read_file_texts(files, ORDERS):
        for line in filter(str.strip, split_lines(text)):
            record = parse_json_object(line, parse_float=str, parse_int=str)
            yield _place(path, ORDERS), line, record and {
                key.lower(): value for key, value in record.items()
            }


def parse_order_rows(files):
    """The raw order rows, with ``orderlines`` as a parsed value."""
    rows = []
    for place, line, record in parse_order_records(files):
        texts = {
            key: json.dumps(value) if isinstance(value, bool) else value
            for key, value in (record or {}).items()
        }
        fields = {
            column: texts.get(column) for column in (*ORDERS.columns, "batterypct")
        }
        fields["orderlines"] = parse_json_or_text(
            (parse_json_object(line) or {}).get("lines")
        )
        rows.append(fields | place | {"rescued_data": line if record is None else None})
    return rows


def parse_weather_rows(files):
    rows = []
    for path, text in read_file_texts(files, WEATHER):
        if text.strip():
            document = parse_json_object(text)
            row = {
                column: (document or {}).get(key)
                for key, column in WEATHER.fields.items()
            }
            row["stationid"] = row["stationid"] and str(row["stationid"])
            days = row["observations"]
            row["observations"] = days and [
                day and {name: day.get(name) for name in OBSERVATION_TYPES}
                for day in days
            ]
            row["observation_count"] = None if days is None else len(days)
            rows.append(
                row
                | {
                    "source_file": path,
                    "rescued_data": text if document is None else None,
                }
            )
    return rows
