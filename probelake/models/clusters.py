"""Cluster targets by behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    size,
    stddev_pop,
    struct,
    try_divide,
)

from probelake.functions.clock import HOUR
from probelake.functions.wording import percent
from probelake.operators.latency import total_ms
from probelake.operators.outages import find_outages_in_streaks
from probelake.operators.streaks import find_streaks, is_probe
from probelake.sources.scratch import materialize_with_metric

_FEATURE_COLUMNS = ("loss_pct", "outage_rate", "mean_ms")


def compute_target_features(log: DataFrame) -> DataFrame:
    """Compute loss percentage, outages per hour of probes and mean latency for each target with a latency sample."""
    streaks = find_streaks(log, samples=True)
    outage_counts = (
        find_outages_in_streaks(streaks)
        .groupBy("target")
        .agg(count("*").alias("outages"))
    )
    mean_ms = try_divide(F.sum(total_ms()), F.sum(size("samples")))
    return (
        streaks.filter(is_probe())
        .groupBy("target")
        .agg(
            F.sum("lines").alias("probes"),
            F.sum("lost").alias("lost"),
            mean_ms.alias("mean_ms"),
        )
        .dropna(subset="mean_ms")
        .join(outage_counts, "target", "left")
        .select(
            "target",
            percent(col("lost"), col("probes")).alias("loss_pct"),
            (coalesce("outages", lit(0)) / col("probes") * HOUR).alias("outage_rate"),
            "mean_ms",
        )
    )


def cluster_targets(target_features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` column to the output of `compute_target_features`."""
    dataset, row_count = materialize_with_metric(target_features, count("*"))
    if not row_count:
        return dataset.withColumn("cluster", lit(0))
    standardized = dataset.withColumn("features", _standardize_features(dataset))
    model = KMeans(
        k=num_clusters, seed=1, initSteps=num_clusters, maxIter=50, tol=0.01
    ).fit(standardized)
    return model.transform(standardized).select(
        *dataset.columns, col("prediction").alias("cluster")
    )


def _standardize_features(df: DataFrame) -> Column:
    """Log-transform the features, which span orders of magnitude, and scale them to zero mean and unit variance."""
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    moments = df.select(
        *[struct(avg(value), stddev_pop(value)) for value in log_features]
    ).first()
    z_scores = [
        (value - mean) / std if std > 1e-12 else lit(0.0)
        for value, (mean, std) in zip(log_features, moments)
    ]
    return array_to_vector(array(*z_scores))
