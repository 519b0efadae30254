"""Tests for shard balance, source stratification and deterministic assignment."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from probelake.llm.sharding import assign_shards, write_shards
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import with_clashing_columns

DOC_SCHEMA = "doc_id bigint, source string, text string"
SIZES = {
    "hot": 1500,
    "books": 700,
    "news": 333,
    None: 60,
    "": 9,
    **{f"blog{i}": 1 for i in range(100)},
}
ROWS = [
    (doc_id, source, None) for doc_id, source in enumerate(Counter(SIZES).elements())
]


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert (
        sorted((row.shard, row.slot) for row in rows) == expected_slots
        and max(sizes) - min(sizes) <= 1
    )


def test_each_shard_and_its_first_half_match_source_distribution(strained_spark):
    rows = assign_shards(frame(strained_spark, DOC_SCHEMA, ROWS), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    for num_slots in (len(rows) // 7 + 1, len(rows) // 14):
        counts = Counter(
            (row.shard, row.source) for row in rows if row.slot < num_slots
        )
        for source, size in SIZES.items():
            assert all(
                abs(counts[shard, source] - size * num_slots / len(rows))
                < 1.5 + size / 200
                for shard in range(7)
            )
    assert len({row.shard for row in rows if SIZES[row.source] == 1}) == 7


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    assigned = collect_rows(assign_shards(frame(spark, DOC_SCHEMA, ROWS), 7))
    assert assigned == collect_rows(
        assign_shards(frame(other_session, DOC_SCHEMA, ROWS[::-1]).repartition(3), 7)
    )
    assert assigned != collect_rows(
        assign_shards(frame(spark, DOC_SCHEMA, ROWS), 7, seed=1)
    )


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    rows = [(1, "a", "")] * 9 + [
        (1, "a", "x" * 200_000),
        (None, None, None),
        (None, None, "b"),
    ]
    assigned = assign_shards(
        with_clashing_columns(frame(spark, DOC_SCHEMA, rows), "Shard", "stratum"),
        shards,
    ).collect()
    assert_balanced_and_contiguous(assigned, shards)
    assert Counter((*row[:3], row.rank) for row in assigned) == Counter(
        (*row, "mine") for row in rows
    )


def test_plan_has_no_python_udfs_and_written_shards_preserve_order(
    spark, tmp_path, capsys
):
    assigned = assign_shards(frame(spark, DOC_SCHEMA, ROWS), 2)
    assigned.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    write_shards(assigned, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards/shard=1").glob("part-*"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(len(ROWS) // 2))
