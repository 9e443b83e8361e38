"""Shared helpers for reading, identifying and updating rows in a document DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate amount of text a task processes at once. Bounds memory use regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20
# Rank assigned to documents with a null ID.
MAX_RANK = 2**63 - 1
DOCUMENT_KEY_COLUMNS = ["rank", "digest"]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def rank() -> Column:
    """Return the document's sort key: its ID, or ``MAX_RANK`` so that null IDs sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK)).alias("rank")


def identity() -> list[Column]:
    """Return two non-null join keys that distinguish documents even when IDs are missing or duplicated."""
    return [rank(), F.xxhash64(sanitized_text()).alias("digest")]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct with its text replaced. If present, ``n_chars`` is updated where the text changes."""
    updated_row = F.col("row").withField("text", text)
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField("n_chars", F.length(text))
    is_unchanged = text == F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return packed_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most ``chunk_bytes`` of text, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, offsets, row_counts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, offsets, row_counts)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_columns: Sequence[Column | str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``passthrough_columns`` plus the ``schema`` columns. ``compute`` maps texts to one array per new column.

    No shuffle is needed. A new column replaces a passthrough column of the same name.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    retained_columns = [
        column
        for column in passthrough_columns
        if not isinstance(column, str) or column.lower() not in result_schema.names
    ]
    packed_df = docs.select(F.struct(*retained_columns).alias("row"), sanitized_text())

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            yield pa.record_batch(
                list(compute(chunk["text"])), schema=arrow_schema
            ).add_column(0, "row", chunk["row"])

    return packed_df.mapInArrow(
        process_batches, StructType([packed_df.schema["row"], *result_schema])
    ).select("row.*", *result_schema.names)
