"""Discover message templates from other probe tools or languages that indicate losses or replies.

Templates are classified by how their lines occur in the log, not by the meaning of their words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    replace,
    sqrt,
    trim,
    when,
)

from probelake.functions import lines as parse
from probelake.functions.clock import parse_timestamp_seconds
from probelake.operators.ordering import previous
from probelake.operators.streaks import BY_TARGET, compact_log, is_loss, last_time

_MEASUREMENT_PATTERN = r"(?i)[=<] ?#(?:[.,]#)? ?ms\b"


def discover_phrases(
    log: DataFrame, min_share: float = 0.5, z_threshold: float = 3.0
) -> DataFrame:
    """Find unrecognized message templates that can be classified as 'loss' or 'reply'.

    Each row has the template (``shape``), its class (``acts_as``), a regex ``pattern`` and
    supporting statistics, including:

    - ``cadence_share``: the fraction of its lines logged one second after the previous timestamped
      line, matching the probe interval. Banners, summaries and notices do not take up an interval.
    - ``after_loss_share``: the fraction that directly follow a recognized loss, as a router's error
      message about the lost packet does.

    A share is significant if it exceeds ``min_share`` by ``z_threshold`` standard errors, which
    guards against small samples. A template that matches the probe interval is a reply if it reports
    a time in milliseconds. Without one it is a loss, as is a template that follows losses.
    """
    line_count = col("lines")

    def is_significant(share_column: str) -> Column:
        return col(share_column) > min_share + z_threshold * sqrt(
            min_share * (1 - min_share) / line_count
        )

    has_latency = col("shape").rlike(_MEASUREMENT_PATTERN)
    matches_cadence = is_significant("cadence_share")
    predicted_class = when(has_latency & matches_cadence, "reply").when(
        ~has_latency & (matches_cadence | is_significant("after_loss_share")), "loss"
    )
    stats = _compute_template_stats(log)
    return stats.select(
        "shape",
        predicted_class.alias("acts_as"),
        _template_to_regex(col("shape")).alias("pattern"),
        *stats.columns[1:]
    ).dropna(subset="acts_as")


def _compute_template_stats(log: DataFrame) -> DataFrame:
    line = col("line")
    template = when(parse.status(line) == parse.OTHER, parse.shape(line, col("target")))
    streaks = compact_log(log, shape=template).withColumn(
        "time", parse_timestamp_seconds(col("stamp"))
    )
    streaks_with_lags = BY_TARGET.running(
        streaks.withColumns({"last_time": last_time(), "is_loss": is_loss()}),
        time_before=previous("last_time"),
        after_loss=previous("is_loss"),
    )
    first_in_cadence = (col("time") - col("time_before")).eqNullSafe(1).cast("int")
    lines_in_cadence = first_in_cadence + col("step") * (col("lines") - 1)
    return (
        streaks_with_lags.filter(col("shape").rlike(r"\p{L}"))
        .groupBy("shape")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("target").alias("targets"),
            (F.sum(lines_in_cadence) / F.sum("lines")).alias("cadence_share"),
            (count_if("after_loss") / F.sum("lines")).alias("after_loss_share"),
        )
    )


def _template_to_regex(template: Column) -> Column:
    """Convert a message template to a regular expression compatible with Java, Python and RE2."""
    escaped = regexp_replace(trim(template), r"[\\.^$|?+()\[\]{}]", r"\\$0")
    return replace(replace(escaped, lit("*"), lit(".+")), lit("#"), lit("[0-9#]+"))
