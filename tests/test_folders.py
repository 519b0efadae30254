"""Tests for reading and publishing folders of text files. The corrupt files are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from probelake.jobs.transfer import export_log, import_logs, read_export, read_import
from probelake.sources import file_tasks, folders
from probelake.sources.file_tasks import escape_path, unescape_path
from probelake.sources.folders import (
    TextFolder,
    append_to_logs,
    publish_texts,
    unpack_files,
)
from tests.building import frame
from tests.comparing import collect_rows

TEXT_SCHEMA = "file_path string, line_no bigint, text string"
BODIES = {
    "site/ping-2001:db8::1.log": "﻿first\r\nsécond\r\r\n\nlast, cut sho".encode(),
    "site/desk 7/ping-büro.log": b"a\r\n" * 20,
    "_spare/.ping-hidden.log": b"x" * 50 + b"\r",
    "ping-büro.log": b"only\n",
    "empty.log": b"",
    "broken.log": b"fine\n" * 10 + b"\xff\n",
}


@pytest.fixture
def tree(tmp_path) -> str:
    for name, body in BODIES.items():
        (tmp_path / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / name).write_bytes(body)
    return str(tmp_path / "tree")


@pytest.mark.parametrize("block_bytes", [1, 7, 4096])
def test_lines_are_independent_of_block_boundaries(spark, tree, block_bytes):
    folder = TextFolder.open(spark, tree, block_bytes=block_bytes)
    readable = BODIES.keys() - {"broken.log"}
    lines = [
        (name, seq, line.decode())
        for name in readable
        for seq, line in enumerate(BODIES[name].splitlines(), 1)
    ]
    assert collect_rows(folder.lines()) == Counter(lines)
    assert collect_rows(folder.readable()) == Counter((name,) for name in readable)
    assert collect_rows(folder.unreadable()) == Counter(
        [("broken.log", "bad_encoding")]
    )


def test_read_tolerates_concurrent_append_but_fails_on_overwrite(spark, tmp_path):
    logfile = tmp_path / "live.log"
    logfile.write_bytes(b"one\ntw")
    folder = TextFolder.open(spark, str(tmp_path))
    logfile.write_bytes(b"one\ntwo\nthree\n")
    assert collect_rows(folder.lines(), "line") == Counter([("one",), ("tw",)])
    logfile.write_bytes(b"begun anew\n")
    with pytest.raises(PySparkException, match="file changed"):
        folder.lines().collect()


def test_unpack_restores_files_of_any_size_from_bounded_batches(
    spark, tmp_path, monkeypatch
):
    write_files = file_tasks.write_files

    def check_size(batch):
        if batch.nbytes > 12 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        file_tasks,
        "write_files",
        lambda batches, **kwargs: write_files(map(check_size, batches), **kwargs),
    )
    text = "".join(f"{number} {'é' * 100}\r\n" for number in range(100_000)).encode()
    bodies = {
        f"{size}.log": text[:size] for size in (0, 1, 1023, len(text), 1024, 1025, 2048)
    }
    files_df = frame(spark, "log_files", [*bodies.items(), ("missing.log", None)])
    folder = unpack_files(files_df, str(tmp_path / "logs"))
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "logs").iterdir()
    } == bodies
    assert ("missing.log", "no_body") in collect_rows(folder.unreadable())


def test_read_import_filters_by_target(spark, tree, tmp_path):
    import_logs(TextFolder.open(spark, tree), str(tmp_path / "table"))
    lines_df = read_import(spark, str(tmp_path / "table"), "büro")
    assert collect_rows(lines_df, "file_path") == {
        ("site/desk 7/ping-büro.log",): 20,
        ("ping-büro.log",): 1,
    }


def test_exported_logs_round_trip_through_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "PART_LINES", 10)
    lines = [("a", seq, f"line {seq}") for seq in range(1, 26)] + [("b", 1, "only")]
    export_log(frame(spark, "probe_log", lines[::-1]), str(tmp_path / "out"))
    parts = sorted(tmp_path.glob("out/~??/ping-a.log/*"))
    assert [len(path.read_text().splitlines()) for path in parts] == [10, 10, 5]
    assert [path.read_text() for path in tmp_path.glob("out/~??/ping-b.log/*")] == [
        "only\n"
    ]
    assert collect_rows(
        read_export(spark, str(tmp_path / "out")), "target", "line_no", "line"
    ) == Counter(lines)
    expected_from_parent_dir = Counter(
        (f"out/ping-{target}.log", *line) for target, *line in lines
    )
    assert (
        collect_rows(TextFolder.open(spark, str(tmp_path)).lines())
        == expected_from_parent_dir
    )


@pytest.mark.parametrize("step", [1, 3, 1000])
@pytest.mark.parametrize("first_seq", [-(2**63), -12, 2**63 - 24_001])
def test_export_preserves_order_and_limits_part_count_for_any_seq_range(
    spark, tmp_path, monkeypatch, first_seq, step
):
    monkeypatch.setattr(folders, "PART_LINES", 10)
    lines = [("a", first_seq + index * step, str(index)) for index in range(25)]
    export_log(frame(spark, "probe_log", lines[::-1]), str(tmp_path / "out"))
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("out/~??/ping-a.log/*"))
    ]
    assert sum(parts, []) == [line for *_, line in lines]
    assert len(parts) <= 4 and max(map(len, parts)) == 10


@pytest.mark.parametrize("far_seqs", [[], [-(2**63), 2**30, 2**40, 2**63 - 1]])
def test_export_preserves_duplicate_blank_and_null_seq_lines(spark, tmp_path, far_seqs):
    # The malformed rows are synthetic.
    rows = [
        ("a", 7, "twice"),
        ("a", 9, "x\r\ny\0"),
        ("a", 7, "twice"),
        ("a", None, "no seq"),
        ("a", 2, ""),
    ]
    export_log(
        frame(spark, "probe_log", rows + [("b", seq, str(seq)) for seq in far_seqs]),
        str(tmp_path / "out"),
    )
    texts = {"a": ["no seq", "", "twice", "twice", "x  y\0"], "b": map(str, far_seqs)}
    expected = Counter(
        (target, *line) for target, text in texts.items() for line in enumerate(text, 1)
    )
    assert (
        collect_rows(
            read_export(spark, str(tmp_path / "out")), "target", "line_no", "line"
        )
        == expected
    )


@pytest.mark.parametrize("row", [(None, 1, "text"), ("a", 2, None)])
def test_export_fails_on_null_target_or_text(spark, tmp_path, row):
    with pytest.raises(PySparkException):
        export_log(
            frame(spark, "probe_log", [("a", 1, "text"), row]), str(tmp_path / "out")
        )
    assert list(tmp_path.iterdir()) == []


def test_append_is_idempotent_and_never_overwrites_part_files(spark, tmp_path):
    def append_line(text: str, batch_id: int) -> None:
        lines_df = frame(
            spark,
            "file_path string, part int, position int, text string",
            [("ping-a.log", 0, 0, text)],
        )
        append_to_logs(lines_df, str(tmp_path / "logs"), batch_id)

    for text, batch_id in [("nine", 9), ("ten", 10), ("ten", 10)]:
        append_line(text, batch_id)
    with pytest.raises(PySparkException, match="FileExistsError"):
        append_line("another nine", 9)
    assert collect_rows(
        read_export(spark, str(tmp_path / "logs")), "line_no", "line"
    ) == Counter([(1, "nine"), (2, "ten")])


def test_publish_is_atomic(spark, tmp_path):
    text = when(col("id") == 7, raise_error(lit("made-up failure"))).otherwise("text")
    lines_df = spark.range(1, 9).select(
        lit("a").alias("file_path"), col("id").alias("line_no"), text.alias("text")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_texts(lines_df, str(tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


def test_publish_fails_if_destination_exists(spark, tree):
    with pytest.raises(FileExistsError):
        publish_texts(frame(spark, TEXT_SCHEMA, []), tree)


@pytest.mark.parametrize("nested", [True, False])
def test_path_escaping_is_reversible_safe_and_collision_free(nested):
    paths = ["a", "A", "a/b", "a.b", "a.b/c", "", "/", "..", "../up", "a//b", "é" * 300]
    paths += ["a.@", "=", "~1a/b", "%41", "+/+"]
    escaped_paths = [escape_path(path, nested) for path in paths]
    assert [unescape_path(escaped) for escaped in escaped_paths] == paths
    assert len({escaped.lower() for escaped in escaped_paths}) == len(paths)
    assert not any(
        other.startswith(f"{escaped}/")
        for escaped in escaped_paths
        for other in escaped_paths
    )
    assert all(
        0 < len(part) < 240 and part not in (".", "..")
        for name in escaped_paths
        for part in name.split("/")
    )
