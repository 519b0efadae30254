"""Import and export logs between folders of text files and tables of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    pmod,
    regexp_extract,
    replace,
)

from probelake.functions.files import log_file_name, target_of
from probelake.operators.ordering import Order
from probelake.operators.streaks import BY_TARGET
from probelake.partitioning import spread
from probelake.sources import folders
from probelake.sources.filesystem import publishing
from probelake.sources.folders import TextFolder
from probelake.sources.scratch import materialize, scratch_scope

_IMPORT_SCHEMA = "file_path string, target string, seq bigint, line string, bucket int"
_BUCKETS = 32


def import_logs(logs: TextFolder, destination: str) -> None:
    """Publish a new folder containing the ``lines`` and ``unreadable`` tables.

    Lines are partitioned by a hash of the target and sorted by target. Single-target reads can then
    use partition and row-group pruning without needing a directory for each of millions of targets.
    """
    lines = (
        logs.lines(target=target_of(col("file_path")))
        .withColumn("bucket", _target_bucket(col("target")))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "target", "file_path", "seq")
    )
    with publishing(lines.sparkSession, destination) as staging_dir:
        lines.write.partitionBy("bucket").parquet(f"{staging_dir}/lines")
        logs.unreadable().write.parquet(f"{staging_dir}/unreadable")


def read_import(
    spark: SparkSession, destination: str, target: str | None = None
) -> DataFrame:
    """Read the lines written by `import_logs`, optionally filtered to one target."""
    lines = spark.read.schema(_IMPORT_SCHEMA).parquet(f"{destination}/lines")
    if target is not None:
        lines = lines.filter(
            (col("bucket") == _target_bucket(lit(target))) & (col("target") == target)
        )
    return lines.drop("bucket")


def export_log(log: DataFrame, destination: str) -> None:
    """Publish a new folder with each target's log as text, replacing embedded line breaks with spaces.

    Each part file covers a span of `PART_LINES` ``seq`` values, so one shuffle routes each line to its
    writer task. If ``seq`` is so sparse that this would produce many small files, parts are split by
    row count instead, which requires a second shuffle.
    """
    sanitized_line = replace(replace("line", lit("\r"), lit(" ")), lit("\n"), lit(" "))
    span_expr = f"seq div {folders.PART_LINES} + int(seq % {folders.PART_LINES} > 0)"
    lines = log.selectExpr("target", "seq", "line", f"{span_expr} AS span")
    with scratch_scope(), publishing(log.sparkSession, destination) as staging_dir:
        span_counts = materialize(lines.groupBy("target", "span").count())
        is_sparse = _is_sparse(span_counts)
        output_lines = (
            _partition_by_count(lines)
            if is_sparse
            else _partition_by_span(lines, span_counts)
        ).select(
            log_file_name(col("target")).alias("file_path"),
            "part",
            col("seq").alias("position"),
            sanitized_line.alias("text"),
        )
        folders.append_to_logs(
            output_lines, staging_dir, addition=0, gathered=not is_sparse
        )


def read_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the output of `export_log` as ``target``, ``file_name``, ``line_no`` and ``line``."""
    # Unlike collected file names, exported names can contain any target, including one with a slash.
    target = regexp_extract("file_path", r"(?s)^ping-(.*)\.log\z", 1)
    lines = TextFolder.open(spark, destination).lines(target=target)
    return lines.selectExpr(
        "target", "file_path AS file_name", "seq AS line_no", "line"
    )


def _is_sparse(span_counts: DataFrame) -> bool:
    """Return whether there are over twice as many spans as required parts. Never true for logs without gaps."""
    min_parts = ceil(F.sum("count") / folders.PART_LINES)
    target_stats = span_counts.groupBy("target").agg(
        count("*").alias("spans"), min_parts.alias("parts")
    )
    return bool(target_stats.selectExpr("sum(spans) > 2 * sum(parts)").first()[0])


def _partition_by_span(lines: DataFrame, span_counts: DataFrame) -> DataFrame:
    """Co-locate each span's lines in one partition and add the span's index within its log as ``part``."""
    numbered_spans = Order(("target",), "span").numbered(
        span_counts.select("target", "span"), "number"
    )
    # The join must reuse the partitions from `spread`, which Spark never splits. With two join keys,
    # Spark would optimize away a constant target and reshuffle the lines, so use one combined key.
    join_key = "concat(target, ' ', coalesce(string(span), '')) AS key"
    parts = numbered_spans.selectExpr(join_key, "number - 1 AS part").hint(
        "shuffle_hash"
    )
    return spread(lines.selectExpr(join_key, "target", "seq", "line"), "key").join(
        parts, "key", "left"
    )


def _partition_by_count(lines: DataFrame) -> DataFrame:
    numbered = BY_TARGET.numbered(lines.drop("span"), "number")
    return numbered.withColumn("part", floor((col("number") - 1) / folders.PART_LINES))


def _target_bucket(target: Column) -> Column:
    return pmod(F.hash(target), lit(_BUCKETS))
