"""Document quality scoring with attention-based multiple-instance learning.

Labels are available per document, not per passage. The model encodes every passage and learns
attention weights over them, so a low-quality section is not averaged out in a long text. It is
trained on a bounded sample of labelled documents, and inference runs as part of the scan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from probelake.functions.frames import before
from probelake.llm.attention import GatedAttention
from probelake.llm.columns import column, unique_column_name, with_text_struct
from probelake.llm.distribution import join_side
from probelake.llm.passages import NUM_FEATURES, Bags, encode_passages

THRESHOLD = 0.5

_BAG_SCHEMA = pa.schema({"features": pa.binary(), "size": pa.int64()})


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> GatedAttention:
    """Train a quality model on documents labelled 0 or 1, using only their text as input.

    Whole documents are sampled in hash order until ``max_documents`` or ``max_bytes`` is reached.
    They are encoded on the executors, so the driver collects features rather than text. Null ids
    and other labels are ignored, duplicate ids are deduplicated to their minimum label and text,
    and null text is treated as empty. With no training data, the model scores every text 0.5.
    """
    texts = docs.select(
        column(id_col).alias("id"), coalesce(column(text_col), lit("")).alias("text")
    )
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    ).filter("label IN (0, 1)")
    sizes = texts.select("id", octet_length("text").alias("bytes"))
    labelled = (
        sizes.join(valid_labels, "id")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("bytes").alias("bytes"))
    )
    sample_order = [xxhash64("id"), "id"]
    preceding_bytes = coalesce(
        F.sum("bytes").over(before(Window.orderBy(*sample_order))), lit(0)
    )
    candidates = labelled.orderBy(*sample_order).limit(max_documents)
    sample = candidates.withColumn("bytes", preceding_bytes).filter(
        col("bytes") < max_bytes
    )

    examples = (
        texts.join(join_side(sample), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    encoded = with_text_struct(examples, "bag", col("text"), _encode_bags, _BAG_SCHEMA)
    table = encoded.select("id", "label", "bag.*").toArrow().sort_by("id")
    features = np.frombuffer(
        b"".join(table["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    return GatedAttention.fit(
        Bags(features, table["size"].to_numpy()), table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: GatedAttention,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, full-text ``score`` in [0, 1], and ``predicted`` label (1 if score >= `THRESHOLD`).

    Null text is scored as empty text, which is a single passage with no words. Rows with null or
    duplicate ids are scored individually, and other columns are ignored.
    """
    scored = _with_score(
        docs.select(column(id_col), column(text_col)).toDF("id", "text"),
        "scored",
        "text",
        model,
    )
    predicted = (col("scored.score") >= THRESHOLD).cast("int")
    return scored.select(
        col("id").alias(id_col), "scored.score", predicted.alias("predicted")
    )


def drop_low_quality(
    docs: DataFrame,
    model: GatedAttention,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all input columns."""
    score_col = unique_column_name(docs, "scored")
    return (
        _with_score(docs, score_col, text_col, model)
        .filter(col(score_col).score >= threshold)
        .drop(score_col)
    )


def _encode_bags(texts: list[bytes]) -> dict:
    features, sizes = encode_passages(texts)
    return {
        "features": [
            bag.tobytes() for bag in np.split(features, np.cumsum(sizes)[:-1])
        ],
        "size": sizes,
    }


def _with_score(
    docs: DataFrame, output_col: str, text_col: str, model: GatedAttention
) -> DataFrame:
    def score_batch(texts: list[bytes]) -> dict:
        return {"score": model.score(encode_passages(texts))}

    return with_text_struct(
        docs,
        output_col,
        column(text_col),
        score_batch,
        pa.schema({"score": pa.float64()}),
    )
