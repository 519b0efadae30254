"""Tables with atomic, idempotent writes on plain Parquet.

Each write creates a subfolder that becomes visible only once complete. The subfolder is named by a
label, such as a micro-batch ID, and the write is skipped if it already exists, so replays are safe.
Writes check a few paths without listing any, so their overhead does not grow with table history.
Nothing is overwritten or deleted. Concurrent writers are not supported.

Jobs access their tables only through these two classes. If Delta Lake or Iceberg is available,
this is where to substitute its append and MERGE operations.
"""

import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number
from pyspark.sql.types import StructType

from probelake.partitioning import enable_shuffle_reuse
from probelake.sources.changes import diff_snapshots
from probelake.sources.filesystem import Folder, publishing

# Partition column containing the label of the write that produced each row.
WRITE_COLUMN = "write"

# Every eighth write to a keyed table compacts the last eight, every 64th the last 64, and so on.
FAN_IN = 8


class Table:
    """An append-only table of labelled writes, each optionally partitioned by the ``partition`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        partition: str = "",
    ):
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)
        self.types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._stored_schema = f"{schema}, {WRITE_COLUMN} string"
        self._format = file_format
        self._partition = partition

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.folder.holds(f"{WRITE_COLUMN}={_validate_label(label)}")

    def append(self, rows: DataFrame, label: str, note: str = "") -> None:
        """Append rows atomically, storing the optional ``note`` in a sidecar file."""
        if self.has(label):
            return
        with publishing(
            self.spark, f"{self.path}/{WRITE_COLUMN}={label}"
        ) as staging_path:
            self.conform(rows).write.save(
                staging_path, self._format, "append", self._partition or None
            )
            if note:
                Folder(self.spark, staging_path).write_note("_note", note)

    def notes(self, labels: str) -> list[str]:
        """Return the notes of all writes whose label matches the glob pattern ``labels``."""
        return list(self.folder.read_notes(f"{WRITE_COLUMN}={labels}/_note"))

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or only the write with the given label."""
        return self.scan(None if label is None else [f"{WRITE_COLUMN}={label}"]).select(
            *self.types
        )

    def scan(self, relative_paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given files or folders under the table path (all by default), including `WRITE_COLUMN`."""
        if relative_paths is None:
            relative_paths = [""] if self.folder.exists() else []
        if not relative_paths:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            ]
            return (
                self.spark.range(1)
                .selectExpr(*null_exprs, f"'' AS {WRITE_COLUMN}")
                .limit(0)
            )
        paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        return self.spark.read.load(
            paths, self._format, self._stored_schema, basePath=self.path
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema."""
        return rows.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            ]
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Writes store only changes, and the latest takes precedence.

    Writes are numbered from 1, and the base-`FAN_IN` digits of the latest version determine which
    are still active. Compacted writes are sorted by key and indexed by a zone map: the min and max
    of the second key column for each file and value of the first. Key lookups use the zone maps to
    skip files, so old rows are only read when needed.
    """

    DELETED = "deleted"

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str]):
        self.key = key
        self._owner, self._position = key[0], key[:2][-1]
        self._changes = Table(
            spark, f"{path}/changes", f"{schema}, {self.DELETED} boolean"
        )
        owner_type, position_type = (
            self._changes.types[name] for name in (self._owner, self._position)
        )
        self._zones = Table(
            spark,
            f"{path}/zones",
            f"file string, owner {owner_type}, first {position_type}, last {position_type}",
        )
        self._labels = Folder(spark, f"{path}/labels")

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        version, step = 0, FAN_IN**9
        while step:
            if self._changes.has(str(version + step)):
                version += step
            else:
                step //= FAN_IN
        return version

    def has(self, label: str) -> bool:
        """Return whether a merge with this label has been committed."""
        return self._labels.holds(
            f"label={_validate_label(label)}"
        ) or label in self._changes.notes(str(self.version()))

    def read(
        self, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, excluding the latest write if its label equals ``before``.

        If ``keys`` is given, return only matching rows. It must contain the first key column, and
        may contain either more key columns or inclusive ``low`` and ``high`` bounds on the second.
        A missing or null bound is treated as unbounded.
        """
        version = self.version()
        writes = list(
            _get_version_labels(version - (before in self._changes.notes(str(version))))
        )
        if keys is None:
            # The base (oldest) write is not shuffled as long as the later changes are small enough to broadcast.
            base_df = self._changes.scan(_get_write_folders(writes[-1:]))
            changes_df = self._changes.scan(_get_write_folders(writes[:-1]))
            df = base_df.join(changes_df, self.key, "left_anti").unionByName(
                self._newest(changes_df, len(writes) - 1)
            )
        else:
            df = self._newest(self._matching(writes, keys), len(writes))
        return (
            df.filter(f"NOT {self.DELETED}")
            .select(*self._changes.types)
            .drop(self.DELETED)
        )

    def merge(
        self, changes_df: DataFrame, label: str = "", is_bulk: bool = False
    ) -> None:
        """Upsert one row per key, and delete the keys whose `DELETED` column is true.

        With ``is_bulk``, sort the write and build its zone map immediately, as compaction does.
        """
        if label and self.has(label):
            return
        version = self.version()
        # A label is committed by its write's note. Copy it to a marker file so it survives cleanup of that write.
        for previous_label in self._changes.notes(str(version)):
            self._labels.write_note(f"label={previous_label}", "")
        flagged_df = (
            changes_df
            if self.DELETED in changes_df.columns
            else changes_df.withColumn(self.DELETED, lit(False))
        )
        df = self._changes.conform(flagged_df)
        write_id = str(version + 1)
        active_writes = list(_get_version_labels(version + 1))
        if writes_to_compact := [
            write
            for write in _get_version_labels(version)
            if write not in active_writes
        ]:
            combined_df = self._changes.scan(
                _get_write_folders(writes_to_compact)
            ).unionByName(df.withColumn(WRITE_COLUMN, lit(write_id)))
            df = self._newest(combined_df, len(writes_to_compact) + 1)
            df = df if len(active_writes) > 1 else df.filter(f"NOT {self.DELETED}")
        if not (writes_to_compact or is_bulk):
            self._changes.append(df, write_id, note=label)
            return
        self._changes.append(df.orderBy(*self.key), write_id, note=label)
        by_file = self._changes.scan(_get_write_folders([write_id])).groupBy(
            "_metadata.file_name", self._owner
        )
        self._zones.append(
            by_file.agg(F.min(self._position), F.max(self._position)).toDF(
                *self._zones.types
            ),
            write_id,
        )

    def accumulate(
        self, rows: DataFrame, label: str, **aggregates: Callable[[str], Column]
    ) -> None:
        """Combine new and stored rows by key using per-column aggregates, such as sum or max, and upsert the result."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.key).agg(
                *[agg_func(name).alias(name) for name, agg_func in aggregates.items()]
            )

        increments_df = enable_shuffle_reuse(aggregate_by_key(rows))
        self.merge(
            aggregate_by_key(
                increments_df.unionByName(
                    self.read(keys=increments_df.select(*self.key))
                )
            ),
            label,
        )

    def revise(self, old: DataFrame, new: DataFrame, label: str = "") -> None:
        """Replace ``old``, a subset of the table's rows, with ``new``, writing only the changes."""
        changes_df = diff_snapshots(old, new, self.key).filter("change != 'kept'")
        self.merge(
            changes_df.withColumn(self.DELETED, col("change") == "deleted"), label
        )

    def superseded(self) -> list[str]:
        """Return folders that are safe to delete, as neither the table nor a replay of its latest write needs them."""
        version = self.version()
        obsolete_writes = set(map(str, range(1, version))) - set(
            _get_version_labels(max(version - 1, 0))
        )
        tables = self._changes, self._zones
        return sorted(
            f"{table.path}/{WRITE_COLUMN}={write}"
            for table in tables
            for write in obsolete_writes
            if table.has(write)
        )

    def _matching(self, writes: list[str], keys: DataFrame) -> DataFrame:
        """Return the changes in ``writes`` that match ``keys``. Writes without a zone map require a full scan."""
        low_col, high_col = (
            (self._position, self._position)
            if self._position in keys.columns
            else ("low", "high")
        )
        lookup_df = keys.toDF(*(f"wanted_{name}" for name in keys.columns))

        def build_overlap_predicates(min_col: str, max_col: str) -> list[str]:
            predicates = [
                (low_col, f"{max_col} >= wanted_{low_col}"),
                (high_col, f"{min_col} <= wanted_{high_col}"),
            ]
            return [
                f"({predicate}) IS NOT FALSE"
                for bound, predicate in predicates
                if bound in keys.columns
            ]

        indexed_writes = [write for write in writes if self._zones.has(write)]
        paths = _get_write_folders(
            [write for write in writes if write not in indexed_writes]
        )
        if indexed_writes:
            zone_condition = expr(
                " AND ".join(
                    [
                        f"owner = wanted_{self._owner}",
                        *build_overlap_predicates("first", "last"),
                    ]
                )
            )
            files_df = (
                self._zones.scan(_get_write_folders(indexed_writes))
                .join(lookup_df, zone_condition, "left_semi")
                .select(WRITE_COLUMN, "file")
            )
            paths += [
                f"{WRITE_COLUMN}={write}/{file}"
                for write, file in files_df.distinct().collect()
            ]
        key_predicates = [
            f"{name} = wanted_{name}" for name in self.key if name in keys.columns
        ]
        key_condition = expr(
            " AND ".join(
                [
                    *key_predicates,
                    *build_overlap_predicates(self._position, self._position),
                ]
            )
        )
        return self._changes.scan(paths).join(lookup_df, key_condition, "left_semi")

    def _newest(self, changes_df: DataFrame, num_writes: int) -> DataFrame:
        if num_writes < 2:
            return changes_df
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(col(WRITE_COLUMN).cast("long").desc())
        )
        return changes_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")


def _get_version_labels(version: int) -> Iterator[str]:
    """Yield the labels of the writes that make up this version of a keyed table, newest first."""
    span = 1
    while version:
        while version % (span * FAN_IN) == 0:
            span *= FAN_IN
        yield str(version)
        version -= span


def _get_write_folders(labels: Sequence[str]) -> list[str]:
    return [f"{WRITE_COLUMN}={label}" for label in labels]


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-', got {label!r}"
        )
    return label
