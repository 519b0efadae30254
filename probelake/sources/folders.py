"""Parallel reads and writes for folder trees of text files of any size.

Collected logs and reports are single files. Logs written by this library are always folders of ordered
part files, ``~<bucket>/<name>/part-<addition>-<part>.txt``, so that tasks can write in parallel and
later runs can append. Readers treat such a folder as one logical file, regardless of its location.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    lpad,
    posexplode,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from probelake.functions import files
from probelake.functions.frames import before
from probelake.partitioning import spread, task_count
from probelake.sources import file_tasks
from probelake.sources.filesystem import Folder, TemporaryFolder, publishing
from probelake.sources.scratch import materialize

BLOCK_BYTES = 2 << 20
PART_LINES = 1 << 18

# Arrow batches hold 10,000 rows by default, so chunks of this size produce batches of about 10 MB.
_PIECE_BYTES = 1 << 10


@dataclass(frozen=True)
class TextFolder:
    """The text files in a folder tree, each read up to the size it had when the tree was opened.

    Files are split into blocks at line boundaries. Opening reads every block once to validate it
    and count its lines, so `lines` can assign line numbers without shuffling the lines.
    """

    uri: str
    blocks: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        expected: DataFrame | None = None,
        escaped: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> "TextFolder":
        """List and validate the files in a folder tree.

        ``expected`` lists each ``file_path`` that should exist; missing files are reported as
        unreadable. Set ``escaped`` for a tree of single files written by this module.
        """
        uri = Folder(spark, path).uri
        folders, recursive = zip(*file_tasks.plan_listing(uri, task_count(spark)))
        listing_df = spark.createDataFrame(
            pa.table({"folder": folders, "recursive": recursive})
        ).mapInArrow(
            partial(file_tasks.list_files, uri=uri, escaped=escaped),
            from_arrow_schema(file_tasks.FILE_SCHEMA),
        )
        return cls._inspect(uri, listing_df, expected, block_bytes)

    @classmethod
    def open_file(
        cls, spark: SparkSession, folder: str, name: str, block_bytes: int = BLOCK_BYTES
    ) -> "TextFolder":
        """Open and validate one logical file without listing the rest of the folder."""
        uri = Folder(spark, folder).uri
        if not (file_rows := file_tasks.find_text_files(uri, name)):
            raise FileNotFoundError(f"{folder}/{name}")
        listing_df = spark.createDataFrame(
            pa.Table.from_pylist(file_rows, file_tasks.FILE_SCHEMA)
        )
        return cls._inspect(uri, listing_df, None, block_bytes)

    @classmethod
    def _inspect(
        cls,
        uri: str,
        listing_df: DataFrame,
        expected: DataFrame | None,
        block_bytes: int,
    ) -> "TextFolder":
        offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(block_bytes))
        ranges_df = listing_df.withColumn("start", explode(offsets)).withColumn(
            "end", col("start") + block_bytes
        )
        blocks_df = _map_blocks(
            ranges_df,
            partial(file_tasks.inspect_blocks, uri=uri),
            file_tasks.BLOCK_SCHEMA,
        )
        if expected is not None:
            blocks_df = blocks_df.unionByName(
                expected.select("file_path"), allowMissingColumns=True
            )
        file_window = Window.partitionBy("file_path")
        line_offset = F.sum("lines").over(
            before(file_window.orderBy("location", "start"))
        )
        is_missing = count("location").over(file_window) == 0
        reason = when(is_missing, files.NO_BODY).otherwise(
            F.max("reason").over(file_window)
        )
        indexed_df = blocks_df.withColumns(
            {"first_seq": coalesce(line_offset, lit(0)) + 1, "reason": reason}
        )
        return cls(uri, materialize(indexed_df))

    def readable(self) -> DataFrame:
        """Return the ``file_path`` of each valid UTF-8 file, including empty files."""
        return self.blocks.where(col("reason").isNull()).select("file_path").distinct()

    def unreadable(self) -> DataFrame:
        """Return the ``file_path`` and failure ``reason`` of each unreadable file."""
        return (
            self.blocks.where(col("reason").isNotNull())
            .select("file_path", "reason")
            .distinct()
        )

    def lines(self, **derived_cols: Column) -> DataFrame:
        """Return ``file_path``, ``seq`` and ``line`` for readable files, plus columns derived from the path.

        The query fails if a file was rewritten after the tree was opened. Appends are safe.
        """
        blocks_df = self.blocks.where(col("reason").isNull() & (col("lines") > 0))
        file_cols = ["file_path", *derived_cols]
        return (
            _map_blocks(
                blocks_df,
                partial(file_tasks.read_blocks, uri=self.uri),
                file_tasks.TEXT_SCHEMA,
            )
            .withColumns(derived_cols)
            .select(*file_cols, "first_seq", posexplode("lines").alias("index", "line"))
            .select(*file_cols, (col("first_seq") + col("index")).alias("seq"), "line")
        )


def unpack_files(files_df: DataFrame, destination: str) -> TextFolder:
    """Write ``(file_path, body)`` rows as files in a new folder tree and open it.

    Bodies are sent to the writer in small chunks, so its memory use is independent of file count and size.
    """
    body = col("body").cast("binary")
    chunks_df = files_df.where(body.isNotNull()).select(
        "file_path", explode(_split_body(body)).alias("body")
    )
    with publishing(files_df.sparkSession, destination) as staging_path:
        _write(chunks_df.withColumn("part", lit("")), staging_path, nested=True)
    return TextFolder.open(
        files_df.sparkSession, destination, expected=files_df, escaped=True
    )


def publish_texts(
    lines: DataFrame,
    destination: str,
    all_paths: DataFrame | None = None,
    nested: bool = True,
) -> None:
    """Write ``(file_path, line_no, text)`` rows to a new folder, one UTF-8 file per path, in line order.

    The folder becomes visible only once complete. A file is created for each ``file_path`` in
    ``all_paths``, even if it has no lines.
    """
    chunks_df = lines.select(
        "file_path",
        col("line_no").alias("position"),
        _text_with_newline().alias("body"),
    )
    if all_paths is not None:
        chunks_df = chunks_df.unionByName(
            all_paths.selectExpr("file_path", "0 AS position", "'' AS body")
        )
    with publishing(lines.sparkSession, destination) as staging_path:
        _write(
            _partition_by_file(chunks_df.withColumn("part", lit(""))),
            staging_path,
            nested,
        )


def append_to_logs(
    lines: DataFrame, folder: str, addition: int, gathered: bool = False
) -> None:
    """Append ``(file_path, part, position, text)`` rows to the corresponding logs in a folder.

    Logs are ordered by ``addition`` (the append's sequence number), part and position. One task writes each
    part of about `PART_LINES` lines. Retrying with the same ``addition`` writes any missing parts.
    Set ``gathered`` to skip the shuffle, but only if each part's rows are already in a single partition.
    """
    part_name = concat(
        lit(f"part-{addition:010d}-"), lpad("part", 10, "0"), lit(".txt")
    )
    chunks_df = _partition_by_file(
        lines.withColumn("body", _text_with_newline()), gathered
    )
    _write(chunks_df.withColumn("part", part_name), folder, nested=False)


def _split_body(body: Column) -> Column:
    """Split a file body into an array of consecutive chunks. An empty body produces one empty chunk."""

    def split_into_chunks(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(_PIECE_BYTES))
        return transform(starts, lambda start: substring(content, start, _PIECE_BYTES))

    # Bind the body to a lambda variable via a single-element array to avoid copying it from the row for every chunk.
    return transform(array(body), split_into_chunks)[0]


def _text_with_newline() -> Column:
    return concat("text", lit("\n"))


def _partition_by_file(pieces: DataFrame, gathered: bool = False) -> DataFrame:
    file_key = ["file_path", "part"]
    if not gathered:
        return spread(pieces, *file_key).sortWithinPartitions(*file_key, "position")
    # Log names share a common prefix, so sorting by a hash first makes comparisons cheaper.
    return pieces.withColumn("hash", xxhash64(*file_key)).sortWithinPartitions(
        "hash", *file_key, "position"
    )


def _write(pieces: DataFrame, folder: str, nested: bool) -> None:
    spark = pieces.sparkSession
    workspace = TemporaryFolder(
        spark, posixpath.dirname(folder.rstrip("/")), "_attempts"
    )
    try:
        writer = partial(
            file_tasks.write_files,
            uri=Folder(spark, folder).uri,
            nested=nested,
            workspace=workspace.uri,
        )
        pieces.select("file_path", "part", col("body").cast("binary")).mapInArrow(
            writer, "location string"
        ).count()
    finally:
        workspace.remove()


def _map_blocks(blocks_df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    return spread(blocks_df, "location", "start").mapInArrow(
        func, from_arrow_schema(schema)
    )
