"""Operators for tables of log files, with one row per file or file copy and the raw bytes in ``body``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from probelake.functions import files
from probelake.partitioning import enable_shuffle_reuse, spread

UNREADABLE_COPY_SCHEMA = "copy_id bigint, file_path string, reason string"

_BLOCK_LINES = 8192


def with_unreadable_reason(files_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a file is unreadable, or null if it is readable."""
    return files_df.withColumn("reason", files.unreadable_reason(col("body")))


def explode_lines(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode readable files into one row per line, with ``file_path``, ``seq``, ``line`` and ``keep_cols``.

    Files are split into blocks and repartitioned first, so a large file is parsed in parallel
    across tasks.
    """
    return _explode_blocks(_blocks(files_df, keep_cols), keep_cols)


def extract_metadata_and_lines(
    files_df: DataFrame, *metadata_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``file_path`` and ``metadata_cols``, and the `explode_lines` output, in one scan."""
    blocks = enable_shuffle_reuse(_blocks(files_df, metadata_cols))
    return blocks.filter("block = 0").select(
        "file_path", *metadata_cols
    ), _explode_blocks(blocks, ())


def _blocks(files_df: DataFrame, keep_cols: tuple[str, ...]) -> DataFrame:
    """Split each file into one row of ``lines`` per ``block``. A file with no lines still gets a row."""
    text = when(
        files.unreadable_reason(col("body")).isNull(), col("body").cast("string")
    )
    split_df = files_df.select(
        "file_path", *keep_cols, files.split_lines(text).alias("lines")
    )
    block_starts = sequence(lit(1), greatest(size("lines"), lit(1)), lit(_BLOCK_LINES))
    blocks = posexplode(
        transform(block_starts, lambda start: F.slice("lines", start, _BLOCK_LINES))
    )
    return spread(
        split_df.select("file_path", *keep_cols, blocks.alias("block", "lines")),
        "file_path",
        "block",
    )


def _explode_blocks(blocks: DataFrame, keep_cols: tuple[str, ...]) -> DataFrame:
    seq = col("block").cast("long") * _BLOCK_LINES + col("index") + 1
    lines = blocks.select(
        "file_path", *keep_cols, "block", posexplode("lines").alias("index", "line")
    )
    return lines.select("file_path", *keep_cols, seq.alias("seq"), "line")


def copy_version() -> Column:
    """Return the sort key for copies of a file: ``copied_at``, then ``copy_id``."""
    return struct("copied_at", "copy_id")


def get_newer_copies(copies: DataFrame, known_versions: DataFrame) -> DataFrame:
    """Return each file's latest readable copy, unless ``known_versions`` has the same or a newer version.

    ``copies`` comes from `with_unreadable_reason`. Both inputs and the result have ``file_path``,
    ``copied_at`` and ``copy_id``.
    """
    latest = (
        copies.filter(col("reason").isNull())
        .groupBy("file_path")
        .agg(F.max(copy_version()).alias("newest"))
    )
    joined = latest.join(
        known_versions.select("file_path", copy_version().alias("known")),
        "file_path",
        "left",
    )
    return joined.filter(col("known").isNull() | (col("newest") > col("known"))).select(
        "file_path", "newest.*"
    )
