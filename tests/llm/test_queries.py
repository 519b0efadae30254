"""Tests for the built-in corpus queries and the corpus pipeline on sample and empty tables."""

import hashlib
import html
import re
import zlib
from base64 import b32encode
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from probelake.llm import queries
from probelake.llm.passages import encode_passages
from probelake.llm.tables import SCHEMAS
from probelake.llm.token_counts import tokenizer_version
from probelake.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from probelake.sources.scratch import materialize
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    with_clashing_columns,
)

SQL_QUERIES = [
    queries.duplicate_groups,
    queries.url_verdicts,
    queries.benchmark_overlap,
]
NON_SQL_QUERIES = [
    queries.packed_pieces,
    queries.page_texts,
    queries.archived_captures,
    queries.token_totals,
    queries.nearest_vectors,
    queries.quality_scores,
    queries.shard_manifest,
]


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def tables(sample) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{sample}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def token_ids(tokenizer_name: str, docs: list[dict]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        for doc in docs
    ]


@pytest.mark.parametrize("query", SQL_QUERIES)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        assert_same_rows(
            query(spark, sample).toArrow(),
            connection.sql(queries.get_query_sql(query)).to_arrow_table(),
        )


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        pq.write_table(frame(spark, schema, []).toArrow(), tmp_path / f"{name}.parquet")
    all_queries = [corpus_pipeline.run, *SQL_QUERIES, *NON_SQL_QUERIES]
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(), all_queries
        )
    assert not any(results)


def test_packed_chunks_have_correct_token_ids_and_minimal_padding(
    spark, sample, tables
):
    expected = Counter()
    for doc, ids in zip(
        tables["documents"], token_ids(queries.TRAINING_TOKENIZER, tables["documents"])
    ):
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 4096)):
            chunk = np.array([*ids, 1][start : start + 4096], ID_TYPE)
            expected[
                doc["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk)
            ] += 1
    packed = queries.packed_pieces(spark, sample).collect()
    assert Counter(row[:5] for row in packed) == expected
    assert (
        len({row.sequence_id for row in packed})
        <= 1.005 * sum(row.length for row in packed) / 4096 + 1
    )


def test_extracts_article_text_from_every_sample_page(spark, sample, tables):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in tables["pages"]
    ]
    assert collect_rows(queries.page_texts(spark, sample)) == Counter(
        (*row, len(row[-1])) for row in expected
    )


def test_capture_index_contains_every_page(spark, sample, tables):
    payloads = {page["page_id"]: page["html"].encode() for page in tables["pages"]}
    expected = [
        (page_id, len(body), b32encode(hashlib.sha1(body).digest()).decode())
        for page_id, body in payloads.items()
    ]
    captures = queries.archived_captures(spark, sample)
    assert collect_rows(
        captures, "page_id", "payload_bytes", "payload_digest"
    ) == Counter(expected)


def test_token_totals_match_full_recount(spark, sample, tables):
    expected = {}
    for name in queries.COUNTED_TOKENIZERS:
        version = tokenizer_version(resolve_tokenizer_path(name))
        for doc, ids in zip(tables["documents"], token_ids(name, tables["documents"])):
            key = doc["source"], doc["lang"], version
            expected[key] = expected.get(key, 0) + np.array(
                [1, len(doc["text"].encode()), len(ids)]
            )
    assert collect_rows(queries.token_totals(spark, sample)) == Counter(
        (*key, *sums) for key, sums in expected.items()
    )


def test_recall_on_sample_embeddings(spark, sample, tables):
    ids, vectors = (
        np.array([row[name] for row in tables["embeddings"]])
        for name in ("vec_id", "embedding")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    nearest = {
        (ids[i], ids[j])
        for i in query_indices
        for j in np.argsort(-unit_vectors @ unit_vectors[i])[1:6]
    }
    results = collect_rows(queries.nearest_vectors(spark, sample), "query_id", "vec_id")
    assert len(nearest & set(results)) >= 0.95 * len(nearest)


def test_quality_model_predicts_held_out_labels(spark, sample, tables):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    for quality in (0, 1):
        labelled = [
            scores[label["doc_id"]]
            for label in tables["labels"]
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in labelled if row.held_out])
            > 0.9
        )


def test_shard_manifest_lists_every_document(spark, sample, tables):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in tables["documents"]}
    manifest = queries.shard_manifest(spark, sample).collect()
    assert sorted(row[:3] for row in manifest) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row.shard for row in manifest} == set(range(24))


def test_each_pipeline_stage_drops_its_target_documents(spark, sample, tables):
    # The spam, duplicates and benchmark contamination are synthetic test data.
    clean = [generate_prose(seed, 300) for seed in range(5)]
    contaminated = f"{generate_prose('before', 100)} {tables['benchmark'][0]['text']} {generate_prose('after', 100)}"
    texts = [
        *clean,
        contaminated,
        clean[0],
        replace_words(clean[1], 2, 0),
        "BUY!! NOW!! " * 100,
    ]
    docs = original = with_clashing_columns(documents(spark, texts))
    for (_, stage), expected_count in zip(
        corpus_pipeline.STAGES, [8, 6, 5, 5], strict=True
    ):
        assert docs.columns == original.columns
        docs = materialize(stage(spark, docs, sample))
        assert collect_rows(docs, "doc_id") == Counter(zip(range(expected_count)))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_keep_edge_case_rows(spark, sample, name, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "nameless")]
    ]
    result = stage(spark, frame(spark, SCHEMAS["documents"], rows), sample)
    assert set(collect_rows(result, "doc_id")) == {row[:1] for row in rows}


def test_quality_stage_keeps_edge_case_rows_that_meet_threshold(spark, sample):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose("short", 300),
        generate_prose("long", 40_000),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), (None, generate_prose("nameless", 300))]
    ] * 2
    scores = queries.build_quality_model(spark, sample).score(
        encode_passages([(row[1] or "").encode() for row in rows])
    )
    actual = collect_rows(
        corpus_pipeline.keep_good_documents(
            spark, frame(spark, SCHEMAS["documents"], rows), sample
        )
    )
    assert actual == Counter(row for row, score in zip(rows, scores) if score >= 0.5)
    assert [actual[row] for row in rows[-3:]] == [2, 2, 2]


@pytest.mark.parametrize(
    "name, copies", [("near_dedup", 1), ("decontamination", 3), ("packing", 3)]
)
def test_downstream_stages_handle_duplicate_rows(spark, sample, name, copies):
    docs = frame(
        spark, SCHEMAS["documents"], [(7, generate_prose(0, 50), None, None, None)] * 3
    )
    assert collect_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample), "doc_id"
    ) == {(7,): copies}
