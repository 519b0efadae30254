"""Daily packet counts, loaded incrementally by received date and updated with late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from probelake.functions.aggregates import packet_counts
from probelake.functions.clock import to_date
from probelake.operators.logs import with_flags
from probelake.sources.ledger import DeduplicationLedger
from probelake.sources.scratch import materialize, scratch_folder, scratch_scope
from probelake.sources.store import KeyedTable

_COUNT_SCHEMA = (
    "target string, day date, ok bigint, lost bigint, loads bigint, last_load date"
)


class DailyCounts:
    """A folder with the ``counts`` table and a deduplication ledger, as duplicates can arrive arbitrarily late."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.counts = KeyedTable(
            spark, f"{folder}/counts", _COUNT_SCHEMA, ["target", "day"]
        )
        self._taken = DeduplicationLedger(spark, f"{folder}/taken")

    def load_all(self, feed: DataFrame) -> None:
        """Load a multi-day feed in ``received_at`` date order, scanning the source once."""
        with scratch_scope():
            staging_path = f"{scratch_folder(self.spark, 'loads')}/feed"
            with_load_date = feed.withColumn("load", col("received_at").cast("date"))
            with_load_date.write.partitionBy("load").parquet(staging_path)
            staged = self.spark.read.schema(with_load_date.schema).parquet(staging_path)
            for (load_date,) in sorted(staged.select("load").distinct().collect()):
                self.load(staged.filter(col("load") == load_date), load_date)

    def load(self, batch: DataFrame, load_date: date) -> None:
        """Merge the messages received on one day. Loads are idempotent and must run in date order."""
        label = f"load-{load_date.isoformat()}"
        if self._taken.has(label):
            return
        # Rejected messages count as neither losses nor replies.
        flagged = with_flags(self._taken.new_messages(batch)).withColumn(
            "day", to_date(col("time"))
        )
        with scratch_scope():
            messages = materialize(
                flagged.select("target", "seq", "day", "is_failure", "is_success")
            )
            probes = messages.filter("is_failure OR is_success").groupBy(
                "target", "day"
            )
            increments = probes.agg(
                *packet_counts(),
                lit(1).alias("loads"),
                lit(load_date).alias("last_load"),
            )
            self.counts.accumulate(
                increments, label, ok=F.sum, lost=F.sum, loads=F.sum, last_load=F.max
            )
            self._taken.record(messages, label)
