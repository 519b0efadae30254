"""Schemas and readers for the input tables, each a Parquet file or folder ``<name>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Stored probe logs. seq is the line's position, unique per target, and is the only ordering key.
    "probe_log": "target string, seq bigint, line string",
    # Same as probe_log, for long-haul links that are monitored continuously for hours.
    "trunk_log": "target string, seq bigint, line string",
    # Raw probe output as delivered. Messages may be late, out of order or duplicated.
    "probe_feed": "target string, seq bigint, observed_at timestamp_ntz, message string, received_at timestamp_ntz",
    # Text logs collected from the monitoring hosts. body is null if the file could not be fetched.
    "log_files": "file_path string, body binary",
    # Later full snapshots of the files in log_files.
    "log_copies": "copy_id bigint, file_path string, copied_at timestamp_ntz, body binary",
    # Invocations of the report command. Null means that an argument was omitted.
    "report_requests": (
        "request_id bigint, work_dir string, target string, logfile string, min_fails int, coarse string"
    ),
    # Target inventory: site, provider, upstream dependency and uptime SLA.
    "probe_targets": "target string, site string, provider string, upstream string, tier decimal(5,3)",
    # Scheduled maintenance windows per site.
    "maintenance_windows": "window_id bigint, site string, starts_at timestamp_ntz, ends_at timestamp_ntz",
    # User-reported issues, some labelled with a cause by a technician.
    "trouble_tickets": "ticket_id bigint, target string, noticed_at timestamp_ntz, cause string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]
