"""Tests for batched word splitting, shingling and tokenization, checked against per-text results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from probelake.llm import tokenizing
from probelake.llm.columns import (
    ARROW_BATCH_BYTES_KEY,
    RUN_BYTES,
    limit_arrow_batch_size,
)
from probelake.llm.tokenizing import Encoder, resolve_tokenizer_path
from probelake.llm.words import NOT_ALPHANUMERIC, Shingles, Words
from tests.llm.corpus import words_of

PARTS = [
    *" \n\t\r.,'sAb1éßİ\0\x85\xa0\u0301\u2003\u3000Σ你",
    " ",
    " ",
    "the",
    "'ll",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=30).map("".join), min_size=1, max_size=6
)


def encode_texts(texts: list[str]) -> list[bytes]:
    return [text.encode() for text in texts]


def assert_one_to_one(values: list, codes: np.ndarray) -> None:
    assert (
        len(set(values)) == len(set(codes)) == len(set(zip(values, codes, strict=True)))
    )


@pytest.mark.parametrize(
    "own_limit, expected", [(None, 4 * RUN_BYTES), (9 * RUN_BYTES, 9 * RUN_BYTES)]
)
def test_arrow_batch_size_uses_default_limit_unless_overridden(
    spark, own_limit, expected
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES_KEY, own_limit)
    texts = limit_arrow_batch_size(
        session.range(2000, numPartitions=1).selectExpr("repeat('x', 10000)")
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(row.n for row in sizes.collect()) == pytest.approx(expected, rel=0.05)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_splitting_matches_regex(texts):
    words = Words(encode_texts(texts), NOT_ALPHANUMERIC)
    expected = [words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_shingles_map_one_to_one_to_hashes_and_codes(texts, size):
    shingles = Shingles(Words(encode_texts(texts)), size)
    word_lists = filter(None, map(words_of, texts))
    expected = [
        tuple(words[i : i + size])
        for words in word_lists
        for i in range(max(len(words) - size + 1, 1))
    ]
    assert_one_to_one(expected, shingles.hashes())
    assert_one_to_one(expected, shingles.codes())


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" + "\0" * count for count in range(20)
    ]
    assert_one_to_one(words, Words(encode_texts(words)).hashes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("slots", [3, 100_003])
def test_fragment_encoding_matches_full_text_tokenization(
    spark, monkeypatch, name, slots
):
    monkeypatch.setattr(tokenizing, "_SLOTS", slots)
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @given(TEXTS)
    @settings(max_examples=500, deadline=None, database=None)
    def assert_matches_tokenizer(texts: list[str]) -> None:
        ids, offsets = encoder.encode(encode_texts(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encodes_latin_characters_and_shared_prefix_words_without_collisions(
    spark, name
):
    letters = [
        f"{letter} a{letter} {letter * 3}b" for letter in map(chr, range(0x21, 0x250))
    ]
    shared_prefix_words = [
        "information"[: size - 1] + "s" * (size - 12) + suffix
        for size in range(1, 20)
        for suffix in ("a", "b", "\0")
    ]
    text = " ".join(letters + shared_prefix_words)
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for _ in range(2):
        assert (
            encoder.encode(encode_texts([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_falls_back_to_full_text_when_tokenizer_does_not_support_splitting(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.BPE({"?": 0, "^": 1, "a": 2}, [], unk_token="?"))
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(str(tmp_path / "marks.json"))
    ids, _ = Encoder(spark, str(tmp_path / "marks.json")).encode([b"aaa aa a"])
    assert ids.tolist() == [1, 2, 2, 2, 0, 2, 2, 0, 2]
