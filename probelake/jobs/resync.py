"""Keep a table of log lines in sync with files that are appended to, truncated or replaced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from probelake.operators.bodies import (
    UNREADABLE_COPY_SCHEMA,
    explode_lines,
    get_newer_copies,
    with_unreadable_reason,
)
from probelake.sources.scratch import materialize
from probelake.sources.store import KeyedTable

# The row with this seq records which copy a file's lines came from. Storing it in the same table
# lets one write update both, so an interrupted job cannot leave them inconsistent.
_VERSION_SEQ = 0
_SCHEMA = (
    "file_path string, seq bigint, line string, copied_at timestamp_ntz, copy_id bigint"
)


class LineTable:
    """A folder containing the ``lines`` and ``unreadable`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = KeyedTable(spark, f"{folder}/lines", _SCHEMA, ["file_path", "seq"])
        self.unreadable = KeyedTable(
            spark,
            f"{folder}/unreadable",
            UNREADABLE_COPY_SCHEMA,
            ["file_path", "copy_id"],
        )

    def load(self, log_files: DataFrame) -> None:
        """Run the initial load from the collected files. Subsequent calls have no effect."""
        null_version = {"copied_at": lit(None), "copy_id": lit(None)}
        self.unreadable.merge(
            with_unreadable_reason(log_files)
            .dropna(subset="reason")
            .withColumns(null_version),
            "initial",
        )
        self._rows.merge(
            explode_lines(log_files).withColumns(null_version), "initial", is_bulk=True
        )

    def merge(self, copies: DataFrame) -> None:
        """Update each file to its latest readable copy, reading only affected files and writing only changed lines."""
        validated = materialize(with_unreadable_reason(copies).drop("body"))
        self.unreadable.merge(validated.dropna(subset="reason"))
        current_versions = self._rows.read(
            keys=validated.select("file_path", lit(_VERSION_SEQ).alias("seq"))
        )
        newer_copies = materialize(get_newer_copies(validated, current_versions))
        lines = explode_lines(copies.join(newer_copies, "copy_id", "left_semi"))
        new_rows = lines.unionByName(
            newer_copies.withColumn("seq", lit(_VERSION_SEQ)), allowMissingColumns=True
        )
        self._rows.revise(
            self._rows.read(keys=newer_copies.select("file_path")), new_rows
        )

    def read(self) -> DataFrame:
        """Return a snapshot of ``file_path``, ``seq`` and ``line`` that is unaffected by later merges."""
        return (
            self._rows.read()
            .filter(col("seq") != _VERSION_SEQ)
            .select("file_path", "seq", "line")
        )
