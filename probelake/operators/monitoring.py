"""Monitor health checks derived from the logs: restarts, logging gaps and packet reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    lit,
    shiftright,
    when,
)

from probelake.functions import lines as parse
from probelake.functions.clock import to_timestamp
from probelake.functions.frames import up_to
from probelake.operators.ordering import Order, last_seen, previous
from probelake.operators.streaks import (
    BY_TARGET,
    compact_log,
    find_streaks,
    is_loss,
    is_probe,
    is_reply,
    last_time,
)
from probelake.operators.stretches import find_segments, total

# icmp_seq is 16 bits, so a drop of more than half its range is a wraparound rather than a late reply.
_WRAPAROUND_THRESHOLD = 32768
_PACKET_BLOCK_BITS = 12


def monitor_sessions(log: DataFrame) -> DataFrame:
    """Split each log into sessions at ping's start-up banner and aggregate each session."""
    counts = {name: total(name) for name in ("lines", "ok", "lost")}
    streaks = find_streaks(log, banner_seq=_banner_seq())
    sessions = find_segments(
        streaks, BY_TARGET, lit(True), restart=col("banner_seq").isNotNull(), **counts
    )
    columns = ["first_seq", "last_seq", "first_ts", "last_ts", *counts]
    numbered = Order(("target",), "first_seq").numbered(
        sessions.select("target", *columns), "session_no"
    )
    return numbered.select("target", "session_no", *columns)


def monitoring_gaps(log: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find lines whose timestamp is before the previous timestamp or more than ``max_gap_seconds`` after it."""
    if max_gap_seconds < 1:
        raise ValueError(f"max_gap_seconds must be at least 1, not {max_gap_seconds}")
    timestamped = find_streaks(log).filter(col("is_stamped") & col("time").isNotNull())
    with_previous = BY_TARGET.carry(
        timestamped.withColumn("last_time", last_time()),
        previous_seq=previous("last_seq"),
        previous_time=previous("last_time"),
    )
    delta_seconds = col("time") - col("previous_time")
    return with_previous.filter(~delta_seconds.between(0, max_gap_seconds)).select(
        "target",
        "seq",
        "previous_seq",
        to_timestamp(col("previous_time")).alias("from_time"),
        to_timestamp(col("time")).alias("to_time"),
        delta_seconds.alias("jump_seconds"),
        when(delta_seconds < 0, "backwards").otherwise("gap").alias("kind"),
    )


def packet_reconciliation(log: DataFrame) -> DataFrame:
    """Match loss and reply lines by packet to distinguish real losses from late replies and duplicates.

    A packet number is unique only within one sequence cycle (``lap``), which ends when the monitor
    restarts or the number wraps around. Packets are counted as ranges and never exploded into rows.
    """
    packets = col("packets")
    losses = col("losses")
    replies = col("replies")
    ranges = _disjoint_ranges(_with_wraparound_count(log))
    return ranges.groupBy("target").agg(
        _sum_if((losses == 0) & (replies > 0), packets).alias("answered"),
        _sum_if((losses > 0) & (replies == 0), packets).alias("never_answered"),
        _sum_if((losses > 0) & (replies > 0), packets).alias("answered_late"),
        _sum_if(losses > 1, packets * (losses - 1)).alias("extra_loss_lines"),
        _sum_if(replies > 1, packets * (replies - 1)).alias("extra_reply_lines"),
        _sum_if(col("number").isNull(), losses).alias("unnumbered_losses"),
    )


def _disjoint_ranges(streaks: DataFrame) -> DataFrame:
    """Return ranges of length ``packets`` starting at ``number``, with constant ``losses`` and ``replies``.

    Uses a sweep line: each streak emits +1 at its first packet and -1 after its last, and a running
    sum of these deltas gives the line count per packet. Unnumbered lines in a ``lap`` form a single
    range with zero packets.
    """
    number = col("number")
    lines = col("lines")
    change = col("change")
    block_keys = ["target", "lap", "block"]
    deltas = (
        streaks.withColumn(
            "change",
            explode(when(number.isNull(), array(lines)).otherwise(lit([1, -1]))),
        )
        .groupBy(
            *block_keys,
            when(change > 0, number).otherwise(number + lines).alias("number"),
        )
        .agg(
            _sum_if(is_loss(), change).alias("losses"),
            _sum_if(is_reply(), change).alias("replies"),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(number)
    counts = {
        name: F.sum(name).over(up_to(block_window)) for name in ("losses", "replies")
    }
    return deltas.withColumns(
        {
            **counts,
            "packets": coalesce(lead(number).over(block_window) - number, lit(0)),
        }
    )


def _with_wraparound_count(log: DataFrame) -> DataFrame:
    """Return probe streaks of consecutive packets from ``number`` within one ``block``, with their ``lap``."""
    icmp_seq = parse.icmp_seq(col("line"))
    number = col("number")
    # Packet numbers that increment with seq have a constant offset from it. Its low bits suffice and avoid overflow.
    low_seq = col("seq").bitwiseAND(2**32 - 1)
    streaks = compact_log(
        log,
        banner_seq=_banner_seq(),
        lead=icmp_seq - low_seq,
        block=shiftright(icmp_seq, _PACKET_BLOCK_BITS),
    )
    first_packet = when(is_probe(), low_seq + col("lead"))
    last_packet = first_packet + col("lines") - 1
    numbered = streaks.select(
        "target",
        "seq",
        "lines",
        "status",
        "banner_seq",
        "block",
        first_packet.alias("number"),
        last_packet.alias("last_number"),
    )
    with_previous = BY_TARGET.carry(
        BY_TARGET.split(numbered), last_number=previous("last_number")
    )
    is_seq_reset = col("banner_seq").isNotNull() | (
        number < col("last_number") - _WRAPAROUND_THRESHOLD
    )
    marked = with_previous.withColumn("lap", when(is_seq_reset, col("seq")))
    return BY_TARGET.carry(marked, lap=last_seen("lap")).filter(is_probe())


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def _banner_seq() -> Column:
    """Return ``seq`` for banner lines and null otherwise, so that each banner forms its own streak."""
    return when(parse.is_banner(col("line")), col("seq"))
