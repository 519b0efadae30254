"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so applying a batch never rescans the corpus: an insert adds a document's
counts, a delete subtracts them, and an update does both. For deletes and updates, the caller
supplies the previous counts, like the before-image in a change data feed.
"""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, octet_length, struct

from probelake.functions.aggregates import sum_columns
from probelake.llm.columns import with_text_struct
from probelake.llm.tokenizing import Encoder
from probelake.sources.scratch import materialize, scratch_scope
from probelake.sources.store import KeyedTable

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_MEASURES = ["documents", "bytes", "tokens"]
_SCHEMA = "cell struct<source: string, lang: string, tokenizer: string>, documents bigint, bytes bigint, tokens bigint"


def tokenizer_version(path: str) -> str:
    """Return the tokenizer file's stem and SHA-256 prefix, so a modified file never adds to old totals."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokenizer``, and text length in ``bytes`` and ``tokens``.

    Both counts are zero for null or empty text. Duplicate rows are each counted, and other columns are ignored.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def count_batch(texts: list[bytes]) -> dict:
        return {"tokens": np.diff(encoder.encode(texts)[1])}

    counted = with_text_struct(
        docs, "counted", col("text"), count_batch, pa.schema({"tokens": pa.int64()})
    )
    return _counts(counted, tokenizer_path, col("counted.tokens"))


def estimate_tokens(
    docs: DataFrame, tokenizer_path: str, bytes_per_token: float = 4.0
) -> DataFrame:
    """Approximate `count_tokens` from byte length, for when totals are needed before tokenization."""
    return _counts(docs, tokenizer_path, ceil(_text_bytes() / bytes_per_token))


def to_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add document counts to the totals."""
    return _to_signed_deltas(counts, 1)


def to_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract document counts from the totals."""
    return _to_signed_deltas(counts, -1)


def to_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace document counts, regrouping them if the source, language or tokenizer changed."""
    return to_delete_deltas(old_counts).unionByName(to_insert_deltas(new_counts))


class TokenRollup:
    """A persisted table of totals that applies each batch of deltas exactly once. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        # Wrapping the keys in a struct makes key matching null-safe.
        self._totals = KeyedTable(spark, folder, _SCHEMA, ["cell"])

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas and return True, or return False if ``batch_id`` is already committed.

        ``deltas`` is a union of `to_insert_deltas`, `to_delete_deltas` and `to_update_deltas` output.
        Only the affected totals are written, and the same write records the batch id, so a commit
        that fails at any point is safe to retry.
        """
        if not batch_id:
            raise ValueError("a batch needs an id")
        if self._totals.has(batch_id):
            return False
        with scratch_scope():
            net_deltas = materialize(
                deltas.groupBy(struct(*_GROUP_KEYS).alias("cell")).agg(
                    *sum_columns(*_MEASURES)
                )
            )
            updated = (
                net_deltas.unionByName(
                    self._totals.read(keys=net_deltas.select("cell"))
                )
                .groupBy("cell")
                .agg(*sum_columns(*_MEASURES))
            )
            is_empty = expr(" AND ".join(f"{measure} = 0" for measure in _MEASURES))
            self._totals.merge(
                updated.withColumn(KeyedTable.DELETED, is_empty), batch_id
            )
        return True

    def totals(self) -> DataFrame:
        """Return total ``documents``, ``bytes`` and ``tokens`` by ``source``, ``lang`` and ``tokenizer``.

        A null source or language forms its own group, and all-zero groups are omitted. Batches may
        be committed in any order, so a total can be negative if a delete arrives before its insert.
        """
        return self._totals.read().select("cell.*", *_MEASURES)


def _counts(docs: DataFrame, tokenizer_path: str, token_count: Column) -> DataFrame:
    version = lit(tokenizer_version(tokenizer_path)).alias("tokenizer")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        version,
        _text_bytes().alias("bytes"),
        token_count.alias("tokens"),
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = [
        f"{sign}L * coalesce({name}, 0) AS {name}" for name in ("bytes", "tokens")
    ]
    return counts.selectExpr(*_GROUP_KEYS, f"{sign}L AS documents", *measures)
