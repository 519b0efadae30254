"""Test the query plan properties needed to scale to large, skewed logs."""

import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    spark_partition_id,
    udf,
    when,
)

from probelake.functions.clock import DAY, format_timestamp
from probelake.jobs.log_store import LogStore
from probelake.jobs.reporting import (
    publish_target_reports,
    report_from_store,
    run_requests,
)
from probelake.jobs.transfer import export_log, import_logs, read_import
from probelake.operators.coincidence import co_outage_pairs
from probelake.operators.monitoring import packet_reconciliation
from probelake.operators.outages import OUTAGE_SCHEMA, find_outages
from probelake.operators.streaks import find_streaks
from probelake.plans.catalog import all_queries
from probelake.sources import folders
from probelake.sources.folders import TextFolder
from probelake.sources.scratch import materialize
from probelake.sources.store import Table
from tests.building import MESSAGES, at, frame, make_log, stamp, make_text
from tests.comparing import collect_rows


def executed_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def max_aggregation_groups(df: DataFrame) -> int:
    """Return the largest output row count of any aggregate node. Collect `df` first, with AQE disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    max_groups = 0
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if "Aggregate" in node.nodeName():
            max_groups = max(max_groups, node.metrics().apply("numOutputRows").value())
    return max_groups


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Add a pass-through filter that increments the accumulator each time a row is read."""
    return df.where(
        udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
    )


@pytest.mark.parametrize(
    "name",
    [
        "outages",
        "coarse_report",
        "loss_heatmap",
        "slow_periods",
        "concurrent_outages",
        "hourly_coverage",
    ],
)
def test_query_scans_log_once_without_single_partition_or_broadcast(
    strained_spark, odd_dir, capsys, name
):
    plan = executed_plan(all_queries()[name](strained_spark, odd_dir), capsys)
    assert len(re.findall(r"FileScan parquet \[[^]]*\bline#", plan)) == 1
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python|InPandas", plan)


def test_skewed_log_is_compacted_and_distributed_across_partitions(spark):
    session, num_rows = spark.newSession(), 2_000_000
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    seq = col("id")
    message = when(seq.between(10, num_rows // 2), "no answer yet").otherwise(
        "64 bytes from a"
    )
    line = concat(lit("["), format_timestamp(seq), lit("] "), message)
    log = session.range(num_rows, numPartitions=8).select(
        lit("a").alias("target"), seq.alias("seq"), line.alias("line")
    )
    partition_sizes = [
        row["count"]
        for row in find_streaks(log).groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) < num_rows / 50
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
    assert [(row.start_seq, row.fails) for row in find_outages(log).collect()] == [
        (10, num_rows // 2 - 9)
    ]


def test_packet_reconciliation_avoids_per_packet_groups(spark):
    session, num_rows = spark.newSession(), 100_000
    session.conf.set("spark.sql.adaptive.enabled", "false")
    line = format_string("8 bytes from a: icmp_seq=%d", col("id") % 65536)
    log = session.range(num_rows).select(
        lit("a").alias("target"), col("id").alias("seq"), line.alias("line")
    )
    counts = packet_reconciliation(log)
    assert counts.collect() == [("a", num_rows, 0, 0, 0, 0, 0)]
    assert 0 < max_aggregation_groups(counts) < num_rows / 10


def test_site_wide_outage_does_not_cause_join_explosion(spark):
    # This test would not finish if all 1.8 billion pairs were generated.
    hosts = [f"host{index}" for index in range(60_000)]
    starts = [(host, 0) for host in hosts] + [
        ("host1", 900),
        ("host2", 905),
        ("host3", 911),
    ]
    outages = frame(
        spark,
        OUTAGE_SCHEMA,
        [(host, start, stamp(start), None, None, 3, True) for host, start in starts],
    )
    targets = frame(
        spark,
        "probe_targets",
        [(host, "campus", None, "host1", None) for host in hosts],
    )
    assert collect_rows(co_outage_pairs(outages, targets)) == {
        ("host1", "host2", "campus", 2, 2, 2, True): 1
    }


def test_read_import_by_target_prunes_partitions(spark, tmp_path, capsys):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/ping-a.log").write_text("one line\n")
    import_logs(TextFolder.open(spark, str(tmp_path / "logs")), str(tmp_path / "table"))
    plan = executed_plan(read_import(spark, str(tmp_path / "table"), "a"), capsys)
    assert (
        re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = \d+", plan)
        and "EqualTo(target,a)" in plan
    )


def test_report_from_store_by_target_prunes_partitions(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    store = LogStore(session, str(tmp_path))
    store.load(make_log(session, {"a": "N1 N2 N3", "b": "S1"}))
    plan = executed_plan(report_from_store(store, "a"), capsys)
    assert (
        re.search(r"PartitionFilters: \[[^]]*shelf#\d+ IN \(live,\d+\)", plan)
        and "EqualTo(target,a)" in plan
    )


def test_archiving_scans_log_exactly_three_times(spark, tmp_path, monkeypatch):
    store = LogStore(spark, str(tmp_path))
    log = make_log(spark, {"a": f"S0 S1 S2 S{15 * DAY}"})
    store.load(log)
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = Table.scan
    monkeypatch.setattr(
        Table, "scan", lambda *args: with_read_counter(original_scan(*args), rows_read)
    )
    summary = store.archive_old_lines()
    assert (
        rows_read.value == 3 * log.count()
    )  # One scan each for the cutoff, archived lines and retained lines.
    assert collect_rows(summary, "archived_lines", "kept_lines") == {(2, 2): 1}


def test_numbering_live_lines_does_not_rescan_stored_lines(
    strained_spark, tmp_path, capsys
):
    store = LogStore(strained_spark, str(tmp_path))
    store.load(make_log(strained_spark, {"a": "S1"}))
    store.append_live(
        frame(strained_spark, "probe_feed", [("a", 1, at(2), MESSAGES["N"], at(2))])
    )
    plan = executed_plan(store.read(), capsys)
    assert len(re.findall(r"FileScan parquet \[[^]]*\bseq#", plan)) == 1


@pytest.mark.parametrize("coarse", [None, "day"])
def test_publishing_reports_scans_log_once(spark, tmp_path, coarse):
    log = materialize(make_log(spark, {"a": "N1 N2 N3 S4", "quiet": "X1"}))
    rows_read = spark.sparkContext.accumulator(0)
    publish_target_reports(
        with_read_counter(log, rows_read), str(tmp_path / "reports"), coarse=coarse
    )
    assert rows_read.value == log.count()


def test_export_shuffles_text_once_and_keeps_part_files_intact_under_skew(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    written_dfs = []
    original_write = folders._write
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "16")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    monkeypatch.setattr(folders, "PART_LINES", 1000)
    monkeypatch.setattr(
        folders,
        "_write",
        lambda df, *args, **kwargs: written_dfs.append(df)
        or original_write(df, *args, **kwargs),
    )
    log = session.range(1, 3001, numPartitions=8).selectExpr(
        "'a' AS target", "id AS seq", "string(id) AS line"
    )
    export_log(log, str(tmp_path / "out"))
    parts = [
        path.read_text().split()
        for path in sorted(tmp_path.glob("out/~??/ping-a.log/*"))
    ]
    assert parts == [
        [str(seq) for seq in range(first_seq, first_seq + 1000)]
        for first_seq in (1, 1001, 2001)
    ]
    written_dfs[0].explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"Exchange\nInput .*\b(line|body)#", plan)) == 1
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize("name", ["run_report_requests", "log_file_audit"])
def test_file_bodies_and_requests_are_scanned_once(
    strained_spark, odd_dir, capsys, name
):
    plan = executed_plan(all_queries()[name](strained_spark, odd_dir), capsys)
    assert len(re.findall(r"FileScan parquet \[[^]]*\bbody#", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[[^]]*\bwork_dir#", plan)) <= 1


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_requests_for_hot_file_are_distributed_across_partitions(
    spark, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    files = frame(session, "log_files", [("w/ping-8.8.8.8.log", make_text("N1 N2 N3"))])
    responses = run_requests(
        frame(
            session, "report_requests", [(request_id, "w") for request_id in range(400)]
        ),
        files,
    )
    partition_sizes = collect_rows(
        responses.selectExpr("spark_partition_id()", "report")
    )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 200
