"""Run a Python function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.session import ensure_checkpoint_dir

# Texts handed to a function at once, and their bytes unless one text alone has
# more; keeps a worker's memory small even when a batch holds many very long texts.
TEXTS_AT_ONCE = 500
BYTES_AT_ONCE = 8 << 20
# Rows of a few numbers each that are sent to every executor; more are joined
# by a shuffle, whose large partitions Spark divides.
MAX_BROADCAST_ROWS = 1_000_000


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, binary: bool = False) -> DataFrame:
    """(doc_id, text) of every row, a null text as an empty one, as UTF-8 bytes if asked."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.select(docs[id_col].alias("doc_id"), (text.cast("binary") if binary else text).alias("text"))


def batches_of(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and ``BYTES_AT_ONCE`` bytes of text, but of one row at least."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            full = int(np.searchsorted(ends, ends[start] - sizes[start] + BYTES_AT_ONCE, side="right"))
            end = max(min(full, start + rows), start + 1)
            yield batch.slice(start, end - start)
            start = end


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: list[T.StructField],
              describe: Callable[[list], list[list]], binary: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id and what ``describe`` returns for its text.

    ``describe`` takes a list of texts and returns one list per field, each
    as long as the texts.
    """
    texts = keyed_texts(docs, id_col, text_col, binary)
    schema = T.StructType([T.StructField("doc_id", texts.schema["doc_id"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches_of(batches):
            columns = describe(batch.column(1).to_pylist())
            arrays = [batch.column(0).cast(arrow.field(0).type),
                      *(pa.array(c, type=f.type) for c, f in zip(columns, list(arrow)[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return texts.mapInArrow(run, schema)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast in a join if they are few; they must be stored, as they are counted first.

    A side that stays where it is can't be held up by a key that most of its rows share.
    """
    return F.broadcast(rows) if rows.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else rows


def without_rows(docs: DataFrame, unwanted: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``unwanted`` names.

    It is given ``docs`` with a number for each row and the name of that
    column, and returns the numbers to drop.  Rows are numbered by their
    place, so ``docs`` must come from stored tables without a shuffle.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    number = "_row"
    while number.lower() in map(str.lower, docs.columns):
        number += "_"
    rows = docs.withColumn(number, F.monotonically_increasing_id())
    drop = unwanted(rows, number).toDF(number).checkpoint()
    return rows.join(broadcast_if_small(drop), number, "left_anti").drop(number)
