"""Tests for column expressions. The malformed lines are synthetic."""

import sys
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from probelake.functions import clock, files, wording
from probelake.functions import lines as parse
from tests.building import frame


@pytest.fixture
def check(strained_spark):
    def assert_results(function, cases: dict, data_type: str = "string") -> None:
        input_df = frame(
            strained_spark, f"value {data_type}", [(value,) for value in cases]
        )
        results = [
            result for (result,) in input_df.select(function(col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_status(check):
    cases = {
        "no answer yet for icmp_seq=7": "fail",
        "From 192.0.2.1 destination HOST unreachable": "fail",
        "NETWORK IS UNREACHABLE": "fail",
        "connect: No route to host": "fail",
        "networK ıſ unreachable": "fail",
        "92 bytes from 192.0.2.1: Destination Host Unreachable": "fail",
        "64 bytes from dns.example: time=1 ms": "ok",
        "1500 bytes from 192.0.2.1": "ok",
        "64 BYTES FROM 192.0.2.1": "other",
        "some bytes from 192.0.2.1": "other",
        "² bytes from 192.0.2.1": "other",
        "PING 192.0.2.1 56(84) bytes of data.": "other",
        "Destination Net Unreachable": "other",
        "Request timeout for icmp_seq 3": "other",
        "no\tanswer yet": "other",
        "": "other",
    }
    check(parse.status, cases)


def test_accepts_all_unicode_decimal_digits(check):
    digits = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isdecimal()
    ]
    check(parse.is_success, {f"{digit} bytes from": True for digit in digits})
    check(parse.has_stamp, {f"[2025-06-02 10:00:0{digit}]": True for digit in digits})


def test_timestamp_is_extracted_by_pattern_at_line_start(check):
    cases = {
        "[2025-06-02 00:00:00] text": "2025-06-02 00:00:00",
        "[2025-13-45 99:00:00]": "2025-13-45 99:00:00",
        " [2025-06-02 00:00:00] text": None,
        "﻿[2025-06-02 00:00:00] text": None,
        "x\n[2025-06-02 00:00:00] text": None,
        "[2025-06-02 00:00:00 text": None,
        "[2025-6-2 00:00:00] text": None,
        "": None,
    }
    check(parse.stamp, cases)


def test_parses_only_valid_timestamps(check):
    valid = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        "2024-02-29 01:02:03",
    ]
    valid += ["2025-03-30 02:30:00", "9999-12-31 23:59:59"]
    invalid = [
        "0000-01-01 00:00:00",
        "2025-02-29 00:00:00",
        "2025-06-02 24:00:00",
        "2016-12-31 23:59:60",
    ]
    invalid += ["２025-06-02 00:00:00"]
    expected = {text: text for text in valid} | dict.fromkeys(invalid)
    check(
        lambda text: clock.format_timestamp(clock.parse_timestamp_seconds(text)),
        expected,
    )


def test_timestamps_are_floored_to_seconds_even_before_epoch(check):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 500000): "1969-12-31 23:59:59",
        datetime(2025, 3, 30, 2, 30, 0, 999999): "2025-03-30 02:30:00",
    }
    check(
        lambda time: clock.format_timestamp(clock.to_epoch_seconds(time)),
        cases,
        "timestamp_ntz",
    )


def test_field_extraction_uses_first_valid_match(check):
    check(
        parse.icmp_seq,
        {
            "icmp_seq=1234567890 icmp_seq=007 icmp_seq=8": 7,
            "ICMP_SEQ=1": None,
            "icmp_seq=": None,
        },
    )
    check(parse.ttl, {"ttl=64 ttl=1": 64, "ttl=٤": None})
    check(
        parse.rtt_ms,
        {
            "time=5ms time=0.25 ms": 0.25,
            "time=12 ms": 12.0,
            "time=1. ms": None,
            "time=1e3 ms": None,
        },
    )
    check(
        parse.loss_reason, {"NO ROUTE TO HOST; no answer yet": "no_route", "fine": None}
    )


def test_shape_masks_the_target_before_numbers(check):
    cases = {
        "[2025-06-02 00:00:00]  10.0.0.1 10x0x0x1": " * #x#x#x#",
        "[2025-06-02 00:00:00]": "",
    }
    check(lambda line: parse.shape(line, lit("10.0.0.1")), cases)


def test_target_is_extracted_from_basename(check):
    cases = {
        "a/ping-2001:db8::1.log": "2001:db8::1",
        "ping-ping-a.log.log": "ping-a.log",
        "a/ping-.log": None,
        "a/PING-A.LOG": None,
        "a/xping-b.log": None,
        "a/ping-b.log\n": None,
        "ping-a.log/notes": None,
    }
    check(files.target_of, cases)


def test_lines_split_on_lf_crlf_and_cr_only(check):
    cases = {
        "": [],
        "\n": [""],
        "a\r\nb\rc\n\rd": ["a", "b", "c", "", "d"],
        "a\x0b\x85 b\r": ["a\x0b\x85 b"],
    }
    check(files.split_lines, cases)


def test_duration_format_matches_python_timedelta(check):
    durations = [0, 6, 3599, 3600, 86399, 86400, 90061, 172800, 86400 * 1000 + 1]
    check(
        wording.duration_text,
        {seconds: str(timedelta(seconds=seconds)) for seconds in durations},
        "bigint",
    )


def test_hourly_uptime_percentages_match_python_formatting(check):
    hour = "2025-06-02 10"
    cases = {
        lost: f"{hour}: 1 outage, {lost} packets lost, {max(3600 - lost, 0) / 3600 * 100:.1f}% up"
        for lost in range(3700)
    }
    check(lambda lost: wording.format_period(lit(hour), lit(1), lost), cases, "bigint")


def test_total_uptime_percentages_match_python_formatting(check):
    cases = {
        ok: f"Total: {ok / 2000 * 100:.1f}% up ({ok} ok, {2000 - ok} lost), {timedelta(seconds=2000 - ok)} down"
        for ok in range(2001)
    }
    check(lambda ok: wording.format_totals(ok, 2000 - ok), cases, "bigint")
