"""Streaming reads from a landing folder, and backfills that replay a stored table through one."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from probelake.functions.clock import to_epoch_seconds
from probelake.sources.scratch import scratch_folder, scratch_scope
from probelake.sources.tables import SCHEMAS
from probelake.streaming.job import StreamingJob


def read_landing(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the named input table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def replay(
    job: StreamingJob,
    df: DataFrame,
    table_name: str,
    deliveries: int = 2,
    in_between: Callable[[], object] | None = None,
) -> DataFrame:
    """Run a new job over all stored rows of an input table and return its result.

    Rows are written unchanged to a landing folder in similarly sized deliveries, in simulated arrival
    order. The job stops after each delivery and restarts from its checkpoint. The ``in_between``
    callback runs before each restart.
    """
    arrival_order = _arrival_order(table_name)
    quantiles = [index / deliveries for index in range(1, deliveries + 1)]
    upper_bounds = (
        df.select(percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
    )
    delivery_index = sum(
        ((arrival_order > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    with scratch_scope():
        landing_dir = scratch_folder(job.spark, "landing")
        for index in range(deliveries):
            if index and in_between:
                in_between()
            df.filter(delivery_index == index).write.parquet(f"{landing_dir}/{index}")
            job.start(
                read_landing(job.spark, landing_dir, table_name)
            ).awaitTermination()
    return job.result()


def _arrival_order(table_name: str) -> Column:
    """Return the column that defines a table's arrival order. Copies are ordered by ID, not by time."""
    received_seconds = to_epoch_seconds(col("received_at"))
    return {
        "probe_log": col("seq"),
        "probe_feed": received_seconds,
        "log_copies": col("copy_id"),
    }[table_name]
