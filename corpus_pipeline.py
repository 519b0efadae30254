"""Corpus pipeline: quality filtering, near-deduplication, decontamination and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables.
All stages but the last are filters that return rows unchanged, preserving extra columns
regardless of their names. Stages read only ``doc_id`` and ``text``, never truncate long texts,
and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from probelake.llm import queries
from probelake.llm.decontamination import drop_contaminated
from probelake.llm.near_duplicates import Likeness, drop_near_duplicates
from probelake.llm.packing import pack_chunks
from probelake.llm.quality import drop_low_quality
from probelake.llm.tables import read_table
from probelake.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result. Null text is scored as empty.
    """
    return drop_low_quality(docs, queries.build_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with a null id are kept, and null or blank texts never match. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, Likeness(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a training sequence.

    Null or empty text yields only the end-of-document token. Rows with null or duplicate ids are all packed.
    """
    return pack_chunks(queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
