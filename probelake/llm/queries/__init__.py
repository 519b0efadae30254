"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

The accompanying ``.sql`` files are DuckDB reference implementations, written for clarity rather than scale.
"""

from collections.abc import Callable
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from probelake.llm import token_counts
from probelake.llm.attention import GatedAttention
from probelake.llm.capture_index import merge_index
from probelake.llm.decontamination import find_contamination
from probelake.llm.main_text.extraction import extract_main_text, train_extractor
from probelake.llm.main_text.layouts import generate_pages
from probelake.llm.near_duplicates import Likeness, find_near_duplicates
from probelake.llm.neighbours import build_index, search_index
from probelake.llm.packing import chunk_documents, pack_chunks
from probelake.llm.quality import score_quality, train_quality_model
from probelake.llm.sharding import assign_shards
from probelake.llm.tables import read_table
from probelake.llm.tokenizing import resolve_tokenizer_path
from probelake.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from probelake.llm.warc import read_archives, write_archives
from probelake.sources.scratch import scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
COUNTED_TOKENIZERS = [TRAINING_TOKENIZER, "byte_bpe_50k.json"]
SHARDS = 24
URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        Likeness(shingle_words=3, threshold=0.85),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"), train_extractor(generate_pages(spark))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read the archives back, and list their records from the merged capture index."""
    archive_dir = f"{scratch_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = merge_index(read_archives(spark, archive_dir, payloads=False))
    order_cols = ["url_key", "timestamp", "position"]
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *order_cols,
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, bytes and tokens by source, language and tokenizer, committing one batch per tokenizer."""
    docs = read_table(spark, data_dir, "documents")
    rollup = token_counts.TokenRollup(spark, scratch_folder(spark, "tokens"))
    for name in COUNTED_TOKENIZERS:
        rollup.commit(
            f"count-{name}",
            token_counts.to_insert_deltas(
                token_counts.count_tokens(docs, resolve_tokenizer_path(name))
            ),
        )
    return rollup.totals()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was ``held_out`` from training."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(pa.Table.from_pylist(URL_RULES)),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size (text plus an 8-byte id) and text checksum.

    The balancing strategy (``law``) is 'rows': row counts differ by at most one. Assignment does not
    depend on ids alone, so ``grown_shard`` (the row's shard if one more were added) is always null.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(entries, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of token ids, ready for packing into sequences of `SEQUENCE_TOKENS`."""
    return chunk_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    """Train a quality model on the labelled documents, holding out a third of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def get_query_sql(query: Callable) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    sql_file = files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
