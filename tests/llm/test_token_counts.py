"""Tests for token totals maintained incrementally from signed deltas, checked against a full recount."""

from collections import Counter

from tokenizers import Tokenizer

from probelake.llm.token_counts import (
    TokenRollup,
    count_tokens,
    to_delete_deltas,
    to_insert_deltas,
    to_update_deltas,
    tokenizer_version,
)
from probelake.llm.tokenizing import resolve_tokenizer_path
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.stopping import retry, stop_once_per_write

COUNT_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, bytes bigint, tokens bigint"


def test_counts_all_bytes_and_tokens_per_row(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 5000)] * 2
    rows = [(None, "web", None, text) for text in texts]
    docs = frame(spark, "doc_id bigint, source string, lang string, text string", rows)
    tokenizer = Tokenizer.from_file(path)
    version = tokenizer_version(path)
    sizes = [
        (len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for text in texts
    ]
    token_counts = count_tokens(
        with_clashing_columns(docs, "tokens", "tokenizer"), path
    )
    assert collect_rows(token_counts) == Counter(
        (None, "web", None, version, *size) for size in sizes
    )


def test_rollup_applies_inserts_deletes_and_updates_exactly_once(spark, tmp_path):
    def make_counts(*rows: tuple):
        return frame(spark, COUNT_SCHEMA, rows)

    web_row = (1, "web", "en", "v1", 40, 10)
    duplicate_row = (2, "web", "en", "v1", 8, 2)
    book_row = (3, "books", "de", "v1", 90, 30)
    null_key_row = (4, None, None, "v1", 5, None)
    batches = {
        "load": to_insert_deltas(
            make_counts(web_row, duplicate_row, duplicate_row, book_row, null_key_row)
        ),
        "takedown": to_delete_deltas(make_counts(book_row)).union(
            to_insert_deltas(make_counts((1, "web", "en", "v2", 40, 7)))
        ),
        "edits": to_update_deltas(
            make_counts(web_row, null_key_row),
            make_counts((1, "web", "fr", "v1", 44, 12), (4, None, None, "v1", 5, 1)),
        ),
        "nothing": to_insert_deltas(make_counts()),
    }
    with stop_once_per_write():
        for batch_id, deltas in batches.items():
            assert (
                retry(
                    lambda: TokenRollup(spark, str(tmp_path)).commit(batch_id, deltas)
                )
                == 1
            )
    rollup = TokenRollup(spark, str(tmp_path))
    assert not any(
        rollup.commit(batch_id, deltas) for batch_id, deltas in batches.items()
    )
    assert collect_rows(rollup.totals()) == Counter(
        [
            ("web", "en", "v1", 2, 16, 4),
            ("web", "fr", "v1", 1, 44, 12),
            ("web", "en", "v2", 1, 40, 7),
            (None, None, "v1", 1, 5, 1),
        ]
    )


def test_tokenizer_version_changes_with_file_content(tmp_path):
    versions = set()
    for content in ("{}", "{ }"):
        (tmp_path / "words.json").write_text(content)
        versions.add(tokenizer_version(str(tmp_path / "words.json")))
    assert len(versions) == 2 and all(
        version.startswith("words@") for version in versions
    )
