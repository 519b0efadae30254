"""Build a globally sorted index of web captures with an external k-way merge of locally sorted runs.

Each capture is one CDXJ line, ``<url key> <timestamp> <json>``, so sorting the lines bytewise
groups every URL's captures in chronological order. Each task sorts its own captures into a run.
The runs are range-partitioned on shared boundaries, and one task merges each partition with a loser
tree. Boundaries are whole lines, so a frequently captured URL can span several partitions.

Runs are stored on disk as blocks in shuffle files. The merge needs a run's next block as soon as it
has consumed the last line of the previous one, so blocks are delivered in the order of those lines
(Knuth's forecasting). A task therefore holds one block per run, regardless of partition size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from probelake.llm.columns import columns_except
from probelake.llm.distribution import KeyRanges
from probelake.partitioning import task_count
from probelake.sources.scratch import materialize

BLOCK_LINES = 256

# Captures host, non-default port, path and query; ignores scheme, user info, "www." and fragment.
_URL_PARTS_PATTERN = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(?:80|443)|(:\d+))?(?=[/?#]|\z)"
    r"/?([^?#]*)\??([^#]*)"
)
_INDEX_COLUMNS = ["part", "position", "url_key", "timestamp", "line"]
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "after": pa.string(),
        "run": pa.int32(),
        "block": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)
_MERGED_SCHEMA = pa.schema(
    {"part": pa.int32(), "position": pa.int64(), "line": pa.string()}
)


def url_key(url: Column) -> Column:
    """A URL in sort-friendly form: ``https://WWW.Example.org:443/A?y=1&x=2#top`` is ``org,example)/a?x=2&y=1``.

    Text that is no URL stands for itself in lower case, and a null or empty one is ``-``. Spaces
    and control characters become ``%20``.
    """
    normalized = regexp_replace(lower(nullif(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(normalized, _URL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = nullif(
        concat(lit("?"), array_join(sort_array(split(query, "&")), "&")), lit("?")
    )
    key = concat_ws(
        "",
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")/"),
        path,
        sorted_query,
    )
    return when(normalized.rlike(_URL_PARTS_PATTERN), key).otherwise(
        coalesce(normalized, lit("-"))
    )


def merge_index(
    captures: DataFrame, parts: int | None = None, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Sort captures by ``url_key`` and ``timestamp``, adding a zero-based ``position`` and a ``part`` number.

    Captures need a ``url`` and an ISO 8601 ``date`` string. All input columns are serialized as JSON
    in the index ``line`` and parsed back, except those whose names collide with the index columns.
    Ties are ordered by that JSON, and duplicate rows are kept. A null date sorts first, as 14 zeros.
    Empty input gives empty output. ``parts`` defaults to enough tasks to saturate the cluster.
    """
    timestamp = rpad(regexp_replace(coalesce("date", lit("")), r"\D", ""), 14, "0")
    payload = captures.select(*columns_except(captures, _INDEX_COLUMNS))
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(struct("*")))
    lines = materialize(payload.select(line.alias("line")))
    key_ranges = KeyRanges(lines, "line", parts or task_count(captures.sparkSession))
    part_sizes = dict(lines.groupBy(key_ranges.of(col("line"))).count().collect())
    part_offsets = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(key_ranges.count)), initial=0
        )
    )
    merged = (
        lines.sortWithinPartitions("line")
        .mapInArrow(
            partial(_split_run_into_blocks, limits=key_ranges, block_lines=block_lines),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        .repartitionById(key_ranges.count, "part")
        .sortWithinPartitions("part", "after", "run", "block")
        .mapInArrow(
            partial(_merge_partitions, starts=part_offsets),
            from_arrow_schema(_MERGED_SCHEMA),
        )
    )
    fields = split("line", " ", 3)
    parsed = {
        "url_key": fields[0],
        "timestamp": fields[1],
        "capture": from_json(fields[2], payload.schema),
    }
    return merged.withColumns(parsed).select(*_INDEX_COLUMNS, "capture.*")


def write_index(index: DataFrame, destination: str) -> None:
    """Write the result of `merge_index` to a new folder of CDXJ files, globally sorted when read in name order."""
    lines = index.select(
        lpad(col("part").cast("string"), 6, "0").alias("part"), "position", "line"
    )
    sorted_lines = lines.repartition("part").sortWithinPartitions("part", "position")
    sorted_lines.drop("position").write.partitionBy("part").text(destination)


def loser_tree_merge(runs: list[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per level of a tournament tree. Ties go to the earlier run.

    Run ``r`` is leaf ``len(runs) + r``. Each internal node stores the loser of its match, so the next
    line of the winning run only has to replay the matches on its path to the root.
    """

    def next_entry(run_id: int) -> tuple[bool, str, int]:
        line = next(runs[run_id], None)
        return line is None, line or "", run_id

    if not runs:
        return
    winners = [None] * len(runs) + [next_entry(run_id) for run_id in range(len(runs))]
    losers = [None] * len(runs)
    for node in range(len(runs) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, line, run_id = winners[1]
    while not is_exhausted:
        yield line
        candidate = next_entry(run_id)
        node = len(runs) + run_id
        while node := node // 2:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
        is_exhausted, line, run_id = candidate


def _split_run_into_blocks(
    batches: Iterator[pa.RecordBatch], limits: KeyRanges, block_lines: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's sorted lines into blocks, each tagged with the line ``after`` which the merge needs it."""

    def iter_blocks() -> Iterator[dict]:
        run_id = TaskContext.get().partitionId()
        for part, lines in groupby(
            (line for batch in batches for line in batch["line"].to_pylist()),
            limits.find,
        ):
            previous_line = None
            for block_id, block in enumerate(_batched(lines, block_lines)):
                yield {
                    "part": part,
                    "after": previous_line,
                    "run": run_id,
                    "block": block_id,
                    "lines": block,
                }
                previous_line = block[-1]

    return (
        pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
        for blocks in _batched(iter_blocks(), 64)
    )


def _merge_partitions(
    batches: Iterator[pa.RecordBatch], starts: list[int]
) -> Iterator[pa.RecordBatch]:
    blocks = (block.as_py() for batch in batches for block in batch.to_struct_array())
    for part, part_blocks in groupby(blocks, itemgetter("part")):
        offset = starts[part]
        for lines in _batched(loser_tree_merge(_blocks_to_runs(part_blocks)), 4096):
            yield pa.record_batch(
                [[part] * len(lines), range(offset, offset + len(lines)), lines],
                _MERGED_SCHEMA,
            )
            offset += len(lines)


def _blocks_to_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Split a partition's block stream into one line iterator per run.

    The stream must start with every run's first block. When a run exhausts a block, its following
    block, if any, must be next in the stream.
    """
    next_block = next(blocks)

    def pop_block() -> dict:
        nonlocal next_block
        current_block, next_block = next_block, next(blocks, None)
        return current_block

    def iter_run_lines(first_block: dict) -> Iterator[str]:
        yield from first_block["lines"]
        while next_block and next_block["run"] == first_block["run"]:
            yield from pop_block()["lines"]

    runs = []
    while next_block and next_block["after"] is None:
        runs.append(iter_run_lines(pop_block()))
    return runs


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch
