"""Tests for benchmark decontamination against a brute-force n-gram search. All benchmark items are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from probelake.llm import decontamination, words
from probelake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from probelake.llm.tables import SCHEMAS
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_shingles,
    with_clashing_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"]


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return "".join(
        rng.choice(["a", "B", "b", "é", "7"]) + rng.choice([" ", ", ", "-\n"])
        for _ in range(num_words)
    )


ITEMS = [(seed, random_text(seed, 3 + seed)) for seed in range(12)] + [
    (3, "É É"),
    (None, "7 7 7"),
    (20, None),
    (21, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "É",
    "É",
    "É_É",
    *(random_text(100 + seed, seed) for seed in range(80)),
]


def reference_overlap(window_words: int) -> Counter:
    windows = [
        (item_id, window)
        for item_id, text in ITEMS
        for window in make_shingles(words_of(text, WORD_PATTERN), window_words)
    ]
    expected = Counter()
    for doc_id, text in enumerate(TEXTS):
        doc_words = tuple(words_of(text, WORD_PATTERN))
        hit_positions = set()
        item_ids = set()
        for item_id, window in windows:
            for start in range(len(doc_words)):
                if doc_words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        expected[
            doc_id,
            len(doc_words),
            len(hit_positions),
            ",".join(sorted(map(str, item_ids - {None}))),
        ] += 1
    return expected


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 250])
def test_hits_match_brute_force_regardless_of_benchmark_partitioning(spark, part_bytes):
    docs = with_clashing_columns(documents(spark, TEXTS))
    benchmark = frame(spark, SCHEMAS["benchmark"], ITEMS * 2)
    result = find_contamination(docs, benchmark, window_words=5, part_bytes=part_bytes)
    assert collect_rows(result.selectExpr(*RESULT_COLUMNS)) == reference_overlap(5)


def test_hits_are_verified_when_all_hashes_collide(spark, monkeypatch):
    for module in (words, decontamination):
        monkeypatch.setattr(
            module, "multipliers", lambda count: np.zeros(count, np.uint64)
        )
    result = find_contamination(
        documents(spark, TEXTS),
        frame(spark, SCHEMAS["benchmark"], ITEMS),
        window_words=5,
    )
    assert collect_rows(result.selectExpr(*RESULT_COLUMNS)) == reference_overlap(5)


def test_span_offsets_are_relative_to_each_document(spark):
    docs = frame(
        spark, "doc_id bigint, text string", [(1, "Né, one two! No. One-two")] * 6
    )
    result = find_contamination(
        docs, frame(spark, SCHEMAS["benchmark"], [(1, "one two")])
    )
    assert collect_rows(result.selectExpr("inline(spans)")) == {
        (1, 3, 5, 12): 6,
        (4, 6, 18, 25): 6,
    }


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = frame(spark, SCHEMAS["benchmark"], [(1, "Which bird sings at night?")])
    expected_by_text = {
        "Café: WHICH bird,\nsings at night? Né! Bird sings at": "Café: ? Né! ",
        "which bird sings": "",
        "Which bird? It sings at dawn.": "Which bird? It sings at dawn.",
        None: None,
    }
    docs = with_clashing_columns(documents(spark, expected_by_text))
    trimmed_docs, filtered_docs = (
        remove(docs, benchmark, 3)
        for remove in (remove_contaminated_spans, drop_contaminated)
    )
    assert trimmed_docs.columns == filtered_docs.columns == docs.columns
    assert collect_rows(trimmed_docs, "doc_id", "text") == Counter(
        enumerate(expected_by_text.values())
    )
    assert collect_rows(filtered_docs, "doc_id", "found") == Counter(
        [(2, "mine"), (3, "mine")]
    )


def test_empty_benchmark_preserves_all_rows(spark):
    docs = frame(spark, "doc_id bigint, text string", [(None, "a"), (1, "a"), (1, "a")])
    assert collect_rows(
        drop_contaminated(docs, frame(spark, SCHEMAS["benchmark"], []))
    ) == collect_rows(docs)
