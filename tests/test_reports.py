"""Test report formatting, publishing jobs and the CLI."""

from collections import Counter

import pytest

from probelake.cli import main
from probelake.jobs.log_store import LogStore
from probelake.jobs.reporting import (
    publish_target_reports,
    report,
    run_requests,
    run_stored_requests,
)
from probelake.jobs.transfer import export_log, read_export, read_import
from probelake.operators.reports import report_lines
from probelake.sources import folders
from tests.building import MESSAGES, at, frame, make_lines, make_log, make_text
from tests.comparing import collect_rows

TWO_HOUR_SCRIPT = "S1 N2 N3 N4 S5 N3601 N3602 N3603 S3604"
EXPECTED_OUTAGE_LINES = [
    "2025-06-02 10:00:02 -> 2025-06-02 10:00:05 (3 packets lost)",
    "2025-06-02 11:00:01 -> 2025-06-02 11:00:04 (3 packets lost)",
]
EXPECTED_DAILY_LINE = "2025-06-02: 2 outages, 6 packets lost"
EXPECTED_TOTALS_LINE = "Total: 33.3% up (3 ok, 6 lost), 0:00:06 down"

REPORTS = {
    None: {
        TWO_HOUR_SCRIPT: EXPECTED_OUTAGE_LINES,
        "S1 N2 N3 N4 N5": ["2025-06-02 10:00:02 -> (still down, 4 packets lost)"],
        "N N N S": ["None -> (still down, 3 packets lost)"],
        "S1": [],
    },
    "hour": {
        TWO_HOUR_SCRIPT: [
            "2025-06-02 10: 1 outage, 3 packets lost, 99.9% up",
            "2025-06-02 11: 1 outage, 3 packets lost, 99.9% up",
            EXPECTED_TOTALS_LINE,
        ],
        "N N N S N3600 N N S "
        + "N0 "
        * 27: [
            "unknown: 1 outage, 3 packets lost",
            "2025-06-02 11: 1 outage, 3 packets lost, 99.9% up",
            "2025-06-02 10: 1 outage, 27 packets lost, 99.2% up",
            "Total: 5.7% up (2 ok, 33 lost), 0:00:33 down",
        ],
        "S1": ["Total: 100.0% up (1 ok, 0 lost), 0:00:00 down"],
        "S1 N2 S3": ["Total: 66.7% up (2 ok, 1 lost), 0:00:01 down"],
        "X1": [],
    },
    "day": {
        TWO_HOUR_SCRIPT: [EXPECTED_DAILY_LINE, EXPECTED_TOTALS_LINE],
        "N1 B2 N3 S4": [
            "2025-06-02: 1 outage, 3 packets lost",
            "Total: 40.0% up (2 ok, 3 lost), 0:00:03 down",
        ],
    },
}


@pytest.mark.parametrize("coarse", REPORTS)
def test_report_text(strained_spark, coarse):
    expected = REPORTS[coarse]
    lines = report_lines(
        make_log(strained_spark, {script: script for script in expected}), coarse=coarse
    )
    assert collect_rows(lines) == Counter(
        (target, *line)
        for target, texts in expected.items()
        for line in enumerate(texts, 1)
    )


def test_request_failures_are_isolated(spark):
    files = frame(
        spark,
        "log_files",
        [("w/ping-8.8.8.8.log", make_text(TWO_HOUR_SCRIPT)), ("w/bad", b"\xff")],
    )
    cases = [
        ((None, None, None, None), "done", "\n".join([*EXPECTED_OUTAGE_LINES, ""])),
        ((None, "", 4, None), "done", ""),
        (("other", "ping-8.8.8.8.log", 4, "day"), "done", EXPECTED_TOTALS_LINE + "\n"),
        (("other", None, None, None), "missing", None),
        (("other", None, 0, None), "bad_argument", None),
        ((None, None, None, "Day"), "bad_argument", None),
        ((None, "bad", None, None), "unreadable", None),
    ]
    requests = frame(
        spark,
        "report_requests",
        [(index, "w", *case[0]) for index, case in enumerate(cases)],
    )
    responses = collect_rows(
        run_requests(requests, files), "request_id", "status", "report"
    )
    assert responses == Counter((index, *case[1:]) for index, case in enumerate(cases))


def test_report_command_finds_default_log(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "ping-8.8.8.8.log").write_bytes(make_text(TWO_HOUR_SCRIPT))
    monkeypatch.chdir(tmp_path)
    assert main(["report", "--coarse", "day"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        EXPECTED_DAILY_LINE,
        EXPECTED_TOTALS_LINE,
    ]


def test_report_command_accepts_threshold_and_logfile(spark, tmp_path, capsys):
    logfile = tmp_path / "2001:db8::1 été.txt"
    logfile.write_bytes(make_text("N2 S3"))
    assert main(["report", "ignored", "1", "--logfile", str(logfile)]) == 0
    assert (
        capsys.readouterr().out
        == "2025-06-02 10:00:02 -> 2025-06-02 10:00:03 (1 packets lost)\n"
    )


def test_report_command_fails_on_unreadable_log_without_partial_output(
    spark, tmp_path, capsys
):
    (tmp_path / "log").write_bytes(make_text(TWO_HOUR_SCRIPT) + b"\xff")
    assert main(["report", "--logfile", str(tmp_path / "log")]) == 1
    captured = capsys.readouterr()
    assert captured.out == "" and "bad_encoding" in captured.err


def test_arguments_are_validated_before_log_lookup(spark, tmp_path):
    with pytest.raises(ValueError, match="min_fails"):
        report(spark, min_fails=0, work_dir=str(tmp_path))
    with pytest.raises(ValueError, match="granularity"):
        report(spark, coarse="week", work_dir=str(tmp_path))
    with pytest.raises(FileNotFoundError, match="ping-8.8.8.8.log"):
        report(spark, work_dir=str(tmp_path))


def test_report_folder_writes_one_report_per_readable_file(spark, tmp_path):
    (tmp_path / "logs/desk").mkdir(parents=True)
    bodies = {
        "ping-a.log": make_text(TWO_HOUR_SCRIPT),
        "healthy.log": make_text("S1"),
        "empty.log": b"",
        "bad.log": b"\xc3",
    }
    for name, body in bodies.items():
        (tmp_path / "logs/desk" / name).write_bytes(body)
    assert main(["report-folder", str(tmp_path / "logs"), str(tmp_path / "out")]) == 0
    reports = {
        path.name: path.read_text().splitlines()
        for path in (tmp_path / "out/reports/desk").iterdir()
    }
    assert reports == {
        "ping-a.log.txt": EXPECTED_OUTAGE_LINES,
        "healthy.log.txt": [],
        "empty.log.txt": [],
    }
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/unreadable"))
    ) == Counter([("desk/bad.log", "bad_encoding")])


def test_monitor_report_export_import_end_to_end(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    feed = [
        ("a", second, at(second), MESSAGES[symbol], at(9 - second))
        for second, symbol in enumerate("SNNNS", 1)
    ]
    frame(spark, "probe_feed", feed).write.parquet(landing_dir)
    assert main(["monitor", landing_dir, store_dir]) == 0
    assert main(["report-store", store_dir, str(tmp_path / "reports")]) == 0
    assert main(["export", store_dir, str(tmp_path / "export")]) == 0
    assert [
        path.read_text().splitlines() for path in tmp_path.glob("reports/*/a.txt")
    ] == [EXPECTED_OUTAGE_LINES[:1]]
    assert [path.read_bytes() for path in tmp_path.glob("export/*/ping-a.log/*")] == [
        make_text("S1 N2 N3 N4 S5")
    ]
    assert main(["import", str(tmp_path / "export"), str(tmp_path / "table")]) == 0
    imported = collect_rows(
        read_import(spark, str(tmp_path / "table"), "a"), "seq", "line"
    )
    assert imported == Counter(enumerate(make_lines("S1 N2 N3 N4 S5"), 1))


def test_all_readers_include_last_part_file_of_export(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(folders, "PART_LINES", 4)
    targets = ["2001:db8::1", "Büro", "büro"]
    export_dir = str(tmp_path / "export")
    export_log(
        make_log(spark, dict.fromkeys(targets, "S1 " * 8 + "N2 N3 N4 S5")), export_dir
    )
    for target in targets:
        assert main(["report", target, "--logs", export_dir]) == 0
    assert (
        main(["report", "--logfile", str(next(tmp_path.glob("export/*/ping-*")))]) == 0
    )
    assert capsys.readouterr().out.splitlines() == EXPECTED_OUTAGE_LINES[:1] * 4
    assert (
        main(["report-folder", export_dir, str(tmp_path / "out")])
        == main(["import", export_dir, str(tmp_path / "in")])
        == 0
    )
    assert [
        path.read_text().splitlines() for path in tmp_path.glob("out/reports/*")
    ] == [EXPECTED_OUTAGE_LINES[:1]] * 3
    assert collect_rows(
        read_import(spark, str(tmp_path / "in")), "target"
    ) == dict.fromkeys(zip(targets), 12)


def test_report_command_reads_lines_appended_by_text_monitor(spark, tmp_path, capsys):
    export_log(make_log(spark, {"A:1": "S1 N2 N3"}), str(tmp_path / "logs"))
    feed = [
        ("A:1", 7, at(5), MESSAGES["S"], at(6.5)),
        ("A:1", 8, at(4), MESSAGES["N"], at(6.2)),
    ]
    frame(spark, "probe_feed", feed * 2).write.parquet(str(tmp_path / "landing"))
    assert main(["monitor-text", str(tmp_path / "landing"), str(tmp_path)]) == 0
    assert main(["report", "A:1", "--logs", str(tmp_path / "logs")]) == 0
    assert capsys.readouterr().out.splitlines() == EXPECTED_OUTAGE_LINES[:1]
    assert [path.read_bytes() for path in tmp_path.glob("echo/*/*/*")] == [
        make_text("N4 S5")
    ]


def test_report_and_export_filter_store_by_target(spark, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    LogStore(spark, store_dir).load(
        make_log(spark, {"8.8.8.8": TWO_HOUR_SCRIPT, "a": "N N N", "b": "S"})
    )
    assert (
        main(["report", "--store", store_dir, "--coarse", "day"]) == 0
        and main(["report", "A", "--store", store_dir]) == 1
    )
    captured = capsys.readouterr()
    assert (
        captured.out.splitlines() == [EXPECTED_DAILY_LINE, EXPECTED_TOTALS_LINE]
        and "no line of 'A' is stored" in captured.err
    )
    assert (
        main(["report-store", store_dir, str(tmp_path / "reports"), "--target", "a"])
        == 0
    )
    assert (
        main(
            [
                "export",
                store_dir,
                str(tmp_path / "export"),
                "--target",
                "a",
                "--target",
                "b",
            ]
        )
        == 0
    )
    assert [path.name for path in tmp_path.glob("reports/*/*")] == ["a.txt"]
    assert collect_rows(read_export(spark, str(tmp_path / "export")), "target") == {
        ("a",): 3,
        ("b",): 1,
    }


def test_equivalent_requests_for_stored_target_are_deduplicated(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.load(make_log(spark, {"8.8.8.8": TWO_HOUR_SCRIPT, "quiet": "X1"}))
    request_args = [
        (None, "", 3, None),
        ("8.8.8.8",),
        (None, None, 3, "detail"),
        ("quiet",),
        ("quiet ",),
        (None, "file"),
    ]
    requests = frame(
        spark,
        "report_requests",
        [(index, "w", *args) for index, args in enumerate(request_args)],
    )
    assert collect_rows(run_stored_requests(requests, store)) == Counter(
        [
            (0, 1, "8.8.8.8", 2, "done", EXPECTED_OUTAGE_LINES[0]),
            (0, 2, "8.8.8.8", 2, "done", EXPECTED_OUTAGE_LINES[1]),
            (2, 0, "8.8.8.8", 1, "bad_argument", None),
            (3, 0, "quiet", 1, "done", None),
            (4, 0, "quiet ", 1, "missing", None),
        ]
    )


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    assert main(["query", "overall_availability", odd_dir, str(tmp_path / "out")]) == 0
    assert ("never up", 0, 130, 0.0, 130) in collect_rows(
        spark.read.parquet(str(tmp_path / "out"))
    )


@pytest.mark.parametrize("coarse", [None, "day"])
def test_publishes_report_per_target_despite_null_and_duplicate_rows(
    spark, tmp_path, coarse
):
    # The malformed rows are synthetic test data.
    log = make_log(spark, {"a": "N1 N2 N3 S4"}, first_seq=-1)
    malformed_rows = [
        ("a", None, MESSAGES["S"]),
        ("unplaced", None, MESSAGES["S"]),
        ("null", 1, None),
        ("blank", 1, ""),
    ]
    dirty_log = log.union(log).union(frame(spark, "probe_log", malformed_rows))
    lines = publish_target_reports(dirty_log, str(tmp_path / "reports"), coarse=coarse)
    assert collect_rows(lines) == collect_rows(report_lines(log, coarse=coarse))
    text = "".join(f"{row.text}\n" for row in lines.orderBy("line_no").collect())
    reports = {path.name: path.read_text() for path in tmp_path.glob("reports/*/*")}
    assert "3 packets lost" in text and reports == {
        "a.txt": text,
        "unplaced.txt": "",
        "null.txt": "",
        "blank.txt": "",
    }
