"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
a word n-gram of a benchmark item; a non-empty item shorter than ``window_words`` is a single window.
The window hashes are broadcast as a set. Every window of every document is looked up in that set
during the scan, and each hash match is verified word by word. Documents are not shuffled.

A broadcast covers at most ``part_bytes`` of benchmark text, or one item if that is longer. A
larger benchmark costs one extra scan per additional part and produces the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    array_union,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    try_element_at,
    when,
    zip_with,
)

from probelake.llm.arrays import (
    lengths_to_offsets,
    multipliers,
    segment_ids,
    concat_ranges,
)
from probelake.llm.columns import column, unique_column_name, with_text_struct
from probelake.llm.words import NOT_ALPHANUMERIC, Shingles, Words
from probelake.sources.scratch import materialize

WINDOW_WORDS = 10
PART_BYTES = 8 << 20

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_FINDING_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the id column, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``benchmark`` must have ``item_id`` and ``text``. ``n_hit`` counts the words covered by a matching
    window. A span is a maximal run of such words, given as the zero-based word range
    ``[first_word, end_word)`` and UTF-8 byte range ``[start, end)``. ``item_ids`` holds the distinct
    ids of the items with a matching window, sorted as strings.

    A null text in either input has no words. An item with a null id still matches but is not
    listed. Duplicate documents each get a row, duplicate items count once, and an empty benchmark
    matches nothing. Other columns are ignored.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return _with_findings(
        texts, col("text"), "found", benchmark, window_words, part_bytes
    ).select(
        col("id").alias(id_col),
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.spans",
        "found.item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    findings_col = unique_column_name(docs, "found")
    scanned = _with_findings(
        docs, column(text_col), findings_col, benchmark, window_words, part_bytes
    )
    return scanned.where(F.size(f"{findings_col}.spans") == 0).drop(findings_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_contamination` from each text, preserving all rows and columns.

    Text outside the spans is unchanged, and a null text stays null.
    """
    findings_col = unique_column_name(docs, "found")
    text = column(text_col)
    spans = col(findings_col).spans
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, octet_length(text))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: text.cast("binary").substr(start + 1, end - start),
    )
    cleaned = when(F.size(spans) == 0, text).otherwise(
        array_join(clean_segments.cast("array<string>"), "")
    )
    scanned = _with_findings(
        docs, text, findings_col, benchmark, window_words, part_bytes
    )
    return scanned.withColumn(text_col, cleaned).drop(findings_col)


@dataclass(frozen=True)
class _WindowSet:
    """A hash index of distinct benchmark windows, with each window's words and the items that contain it.

    The windows for the hash in slot ``s`` start at ``window_bounds[s]``. Window ``w`` is
    ``text[starts[w]:ends[w]]`` and occurs in ``items[item_bounds[w]:item_bounds[w + 1]]``.
    """

    lengths: set[int]
    hashes: pd.Index
    window_bounds: np.ndarray
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, item_ids: list[str | None], texts: list[bytes], size: int
    ) -> "_WindowSet":
        words = Words(texts, NOT_ALPHANUMERIC)
        windows = Shingles(words, size)
        item_indices = segment_ids(windows.counts)
        hashes = windows.hashes()
        codes = windows.codes()
        first_words = concat_ranges(words.bounds[:-1], windows.counts)
        lengths = np.minimum(words.counts, size)[item_indices]
        order = np.lexsort((codes, hashes))
        group_starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        distinct_indices = order[group_starts]
        distinct_hashes, windows_per_hash = np.unique(
            hashes[distinct_indices], return_counts=True
        )
        return cls(
            lengths=set(np.unique(lengths).tolist()),
            hashes=pd.Index(distinct_hashes),
            window_bounds=lengths_to_offsets(windows_per_hash).astype(np.int32),
            text=words.data,
            starts=words.starts[first_words[distinct_indices]].astype(np.int32),
            ends=words.ends[(first_words + lengths - 1)[distinct_indices]].astype(
                np.int32
            ),
            item_bounds=np.append(group_starts, len(order)).astype(np.int32),
            items=item_indices[order].astype(np.int32),
            item_ids=item_ids,
        )

    def scan(self, texts: list[bytes]) -> dict:
        """Scan a batch of documents and return the columns of `_FINDING_SCHEMA`."""
        words = Words(texts, NOT_ALPHANUMERIC)
        spans = [[] for _ in texts]
        windows = [set() for _ in texts]
        for first_word, end_word, doc_idx, slot in sorted(self._hits(words)):
            start = words.starts[first_word]
            end = words.ends[end_word - 1]
            doc_offset = words.origins[doc_idx]
            window = self._verify(slot, words.data[start:end].split())
            if window is None:
                continue
            windows[doc_idx].add(window)
            doc_spans = spans[doc_idx]
            first_word = first_word - words.bounds[doc_idx]
            end_word = end_word - words.bounds[doc_idx]
            if not doc_spans or doc_spans[-1]["end_word"] < first_word:
                doc_spans.append(
                    {
                        "first_word": first_word,
                        "start": start - doc_offset,
                        "end_word": first_word,
                    }
                )
            if doc_spans[-1]["end_word"] < end_word:
                doc_spans[-1].update(end_word=end_word, end=end - doc_offset)
        return {
            "n_words": words.counts,
            "spans": spans,
            "item_ids": list(map(self._items_with, windows)),
        }

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (first word, end word, document index, hash slot) for each n-gram whose hash is in the set."""
        word_hashes = words.hashes()
        hashes = np.zeros_like(word_hashes)
        for length, weight in enumerate(
            multipliers(max(self.lengths, default=0)), start=1
        ):
            last_word_hashes = word_hashes[length - 1 :]
            hashes = hashes[: len(last_word_hashes)]
            hashes += weight * last_word_hashes
            if length in self.lengths:
                slots = self.hashes.get_indexer(hashes)
                first_words = np.flatnonzero(slots >= 0)
                doc_indices = np.searchsorted(words.bounds, first_words, "right") - 1
                hits = np.stack(
                    [
                        first_words,
                        first_words + length,
                        doc_indices,
                        slots[first_words],
                    ],
                    axis=1,
                )
                yield from map(
                    tuple,
                    hits[
                        first_words + length <= words.bounds[doc_indices + 1]
                    ].tolist(),
                )

    def _verify(self, slot: int, words: list[bytes]) -> int | None:
        """Return the window in this hash slot that exactly matches ``words``, or None."""
        for window in range(self.window_bounds[slot], self.window_bounds[slot + 1]):
            if self.text[self.starts[window] : self.ends[window]].split() == words:
                return window
        return None

    def _items_with(self, windows: set[int]) -> list[str]:
        bounds = self.item_bounds
        items = {
            item
            for window in windows
            for item in self.items[bounds[window] : bounds[window + 1]].tolist()
        }
        return sorted({self.item_ids[item] for item in items} - {None})


def _with_findings(
    docs: DataFrame,
    text: Column,
    name: str,
    benchmark: DataFrame,
    window_words: int,
    part_bytes: int,
) -> DataFrame:
    """Add a `_FINDING_SCHEMA` struct column.

    For every benchmark part except the last, only the matches are materialized, keyed by text digest.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, got {window_words}")
    digest, earlier_hits = sha2(text, 256), []
    for item_ids, texts, is_last in _split_benchmark(benchmark, part_bytes):
        # Broadcast only the fields, since the object would need its class installed on the executors.
        windows = docs.sparkSession.sparkContext.broadcast(
            vars(_WindowSet.of(item_ids, texts, window_words))
        )
        scanned = with_text_struct(
            docs, name, text, partial(_scan_texts, windows=windows), _FINDING_SCHEMA
        )
        if not is_last:
            hits = scanned.select(digest.alias("digest"), f"{name}.*").where(
                F.size("spans") > 0
            )
            earlier_hits.append(materialize(hits.dropDuplicates(["digest"])))
            windows.destroy()
    if not earlier_hits:
        return scanned
    earlier_col = unique_column_name(scanned, "earlier")
    agg_exprs = [
        flatten(collect_list(field)).alias(field) for field in ("spans", "item_ids")
    ]
    hits_by_digest = (
        reduce(DataFrame.union, earlier_hits)
        .groupBy("digest")
        .agg(*agg_exprs)
        .select(struct("*").alias(earlier_col))
    )
    joined = scanned.join(hits_by_digest, digest == col(earlier_col).digest, "left")
    return joined.withColumn(name, _merge_findings(col(name), col(earlier_col))).drop(
        earlier_col
    )


def _split_benchmark(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[tuple[list, list, bool]]:
    """Yield ``(item_ids, texts, is_last)`` for each benchmark part. Always yields at least one part."""
    item_ids, texts, buffered_bytes = [], [], 0
    for item_id, text in (
        benchmark.where("text != ''")
        .selectExpr("string(item_id)", "binary(text)")
        .toLocalIterator()
    ):
        if texts and buffered_bytes + len(text) > part_bytes:
            yield item_ids, texts, False
            item_ids, texts, buffered_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        buffered_bytes += len(text) + len(item_id or "")
    yield item_ids, texts, True


def _scan_texts(texts: list[bytes], windows: Broadcast) -> dict:
    return _WindowSet(**windows.value).scan(texts)


def _merge_findings(current: Column, earlier: Column) -> Column:
    """Merge the current findings with any from earlier parts, combining overlapping or adjacent spans."""

    def add_span(spans: Column, span: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        merged_span = last_span.withField(
            "end_word", greatest(last_span.end_word, span.end_word)
        )
        merged_span = merged_span.withField("end", greatest(last_span.end, span.end))
        updated_spans = array_append(
            F.slice(spans, 1, greatest(F.size(spans) - 1, lit(0))), merged_span
        )
        return when(span.first_word <= last_span.end_word, updated_spans).otherwise(
            array_append(spans, span)
        )

    spans = aggregate(
        array_sort(concat(current.spans, earlier.spans)),
        F.slice(current.spans, 1, 0),
        add_span,
    )
    item_ids = array_sort(array_union(current.item_ids, earlier.item_ids))
    return when(earlier.isNull(), current).otherwise(
        current.withField("spans", spans).withField("item_ids", item_ids)
    )
