"""URL allow/block filtering by host and path, implemented as a sort-merge range join with the rules.

Reversing its labels turns ``www.example.net`` into the key ``net.example.www.``. A host and all its
subdomains then form one key interval, and any two such intervals are nested or disjoint. URLs and
rules are sorted together by key and matched in a single pass using a stack of active rules.

Neither side is broadcast, so this scales to millions of rules. Keys are range-partitioned to balance
URL counts, and each rule is replicated to every partition that its interval overlaps. URL keys are
salted with a hash suffix so that a large host can be split across partitions.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    translate,
)
from pyspark.sql.types import StructType

from probelake.llm.columns import column
from probelake.llm.distribution import KeyRanges
from probelake.partitioning import task_count

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_RESULT_SCHEMA = "host string, path string, rule string, verdict string"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, URL ``host`` and ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (see `RULE_SCHEMA`) matches its host and all subdomains if its path is a prefix of the
    URL's path. Its name is its host plus its path. The longest name takes precedence, then the
    longer host, then 'block'. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A null rule path matches every path; rules with a null host or an invalid verdict are ignored.

    Rows with null or duplicate ids are evaluated individually, and other columns are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be '{ALLOW}' or '{BLOCK}', got {default!r}")
    url = coalesce(column(url_col), lit(""))
    urls = pages.select(
        column(id_col).alias("id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn(
        "key", concat(_reversed_host(), lit("./"), F.hex(F.hash("id", "path")))
    )
    key_ranges = KeyRanges(urls, "key", task_count(pages.sparkSession))
    # "/" sorts immediately after ".", so "host/" is the upper bound for keys that start with "host.".
    start, end = (concat(_reversed_host(), lit(suffix)) for suffix in "./")
    rule_intervals = (
        rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .select(
            "*",
            start.alias("key"),
            explode(sequence(key_ranges.of(start), key_ranges.of(end))).alias("part"),
        )
    )
    urls_and_rules = urls.withColumn("part", key_ranges.of(col("key"))).unionByName(
        rule_intervals, allowMissingColumns=True
    )
    schema = StructType(
        [urls_and_rules.schema["id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    sorted_rows = urls_and_rules.repartitionById(
        key_ranges.count, "part"
    ).sortWithinPartitions("key")
    return sorted_rows.mapInArrow(
        partial(_match_sorted_urls, default=default), schema
    ).withColumnRenamed("id", id_col)


class _HostRules:
    """The rules for a single host, which all share one key interval."""

    def __init__(self, key: str, host: str):
        self.key = key
        self.host = host
        self._verdicts: dict[str, str] = {}
        self._path_lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        if self._verdicts.get(path) != BLOCK:
            self._verdicts[path] = verdict
        self._path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        """Yield the name and verdict of each rule that matches ``path``."""
        for length in self._path_lengths:
            if verdict := self._verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs against rules in a stream of rows sorted by key. Rows with a non-null verdict are rules."""
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                )
                rule, url_verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, default)
                )
                rules.append(rule)
                verdicts.append(url_verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["id", "host", "path"])
        result_arrays = [
            pa.array(values, urls["host"].type) for values in (rules, verdicts)
        ]
        yield pa.record_batch(
            [*urls.columns, *result_arrays], [*urls.schema.names, "rule", "verdict"]
        )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host() -> Column:
    return array_join(reverse(split("host", r"\.")), ".")
