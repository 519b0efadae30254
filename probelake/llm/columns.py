"""Helpers for adding columns without name collisions and for passing text to Python UDFs in batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import from_arrow_schema

# Bytes of text to process per batch. The derived arrays use roughly 20 times as much memory.
RUN_BYTES = 1 << 18

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing = {name.lower() for name in df.columns}
    while name in existing:
        name += "_"
    return name


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = RUN_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in batches of about ``batch_bytes``. Nulls are treated as empty."""
    batch, buffered_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        batch.append(text.as_py() or b"")
        buffered_bytes += len(batch[-1])
        if buffered_bytes >= batch_bytes:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch
    # Workers are reused across jobs, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the size of Arrow batches sent to Python, unless the session already sets `ARROW_BATCH_BYTES_KEY`.

    Spark's default lets each task hold several copies of 64 MB of text off-heap. The limit can only
    be set at session level, so it persists after this call. It does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, 4 * RUN_BYTES)
    return df


def with_text_struct(
    df: DataFrame,
    name: str,
    text: Column,
    batch_fn: Callable[[list[bytes]], Mapping],
    schema: pa.Schema,
) -> DataFrame:
    """Add a struct column computed by ``batch_fn``, which maps a batch of texts to the columns of ``schema``.

    The struct is produced by exploding a single-element array, so the UDF is evaluated once per text
    no matter how many filters and fields reference it.
    """

    def compute_structs(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.RecordBatch.from_pydict(batch_fn(batch), schema).to_struct_array()
            for batch in iter_text_batches(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    struct_col = arrow_udf(compute_structs, from_arrow_schema(schema))(text)
    return limit_arrow_batch_size(df).withColumn(name, explode(array(struct_col)))
