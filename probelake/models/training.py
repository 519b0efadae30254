"""Shared training utilities: a last-week holdout split and a reproducible random forest."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, create_map, lit, map_from_arrays

from probelake.functions.clock import WEEK
from probelake.partitioning import spread


def in_last_week(time: Column, max_time: int | Decimal | None) -> Column:
    """Return whether ``time``, in seconds, is less than seven days before ``max_time``."""
    return time > lit(max_time) - WEEK


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble features into a float array, imputing nulls with -1.

    Casting to single precision masks rounding differences in sums, which depend on row order.
    """
    return array(
        *[
            coalesce(value.cast("float"), lit(-1).cast("float"))
            for value in features.values()
        ]
    )


def with_class_probabilities(
    df: DataFrame,
    keys: list[str],
    label_column: str,
    trees: int,
    depth: int,
    min_leaf: int,
) -> DataFrame:
    """Fit a random forest to predict ``label_column`` from ``features`` on the 'train' ``split``, and score all rows.

    Adds ``chances``, a map from each training label, as a string, to its probability. It is null if
    the training set is empty. The model is deterministic regardless of row order or partitioning.
    """
    train_df = df.filter(col("split") == "train").select(
        *keys, "features", col(label_column).cast("string").alias("label")
    )
    # The extra class from handleInvalid="keep" avoids the binary training summary, which ships the session to every task.
    indexer = StringIndexer(
        inputCol="label",
        outputCol="class",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    indexer_model = indexer.fit(train_df)
    if len(indexer_model.labels) < 2:
        constant_probs = (
            create_map(lit(indexer_model.labels[0]), lit(1.0))
            if indexer_model.labels
            else lit(None)
        )
        return df.withColumn("chances", constant_probs.cast("map<string,double>"))
    vector = array_to_vector(col("features"))
    classifier = RandomForestClassifier(
        featuresCol="vector",
        labelCol="class",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        seed=1,
    )
    model = classifier.fit(
        indexer_model.transform(
            spread(train_df, *keys).sortWithinPartitions(*keys)
        ).withColumn("vector", vector)
    )
    class_probs = F.slice(
        vector_to_array(col("probability")), 1, len(indexer_model.labels)
    )
    scored = model.transform(df.withColumn("vector", vector))
    return scored.select(
        *df.columns,
        map_from_arrays(lit(indexer_model.labels), class_probs).alias("chances")
    )
