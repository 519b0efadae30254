"""Train the DOM node classifier and use it to extract each page's main text.

The model predicts the log-odds that each DOM node contains main text. Thresholding nodes
independently could keep a paragraph inside a dropped sidebar. Decoding instead selects the set of
nodes that maximizes the total log-odds, subject to every selected node's parent also being selected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from probelake.llm.columns import (
    column,
    limit_arrow_batch_size,
    iter_text_batches,
    with_text_struct,
)
from probelake.llm.distribution import hash_fraction
from probelake.llm.main_text.boosting import BoostedTrees
from probelake.llm.main_text.dom import parse_pages
from probelake.llm.main_text.features import Tree, compute_node_features
from probelake.sources.scratch import materialize_with_metric, scratch_scope

_BLOCK_SEPARATOR = "\n\n"


def train_extractor(annotated_df: DataFrame, max_nodes: int = 200_000) -> BoostedTrees:
    """Train the classifier on rows of ``html`` and its main ``text``, whose blocks are separated by blank lines.

    A node is labeled positive if it contains a block of the text. Executors parse and featurize all
    pages, then whole pages are sampled by hash so that at most about ``max_nodes`` nodes are collected
    to the driver. Rows with a null in either column are dropped, and the rest are deduplicated.
    A model trained on no rows extracts no text.
    """
    pages_df = (
        annotated_df.select("html", "text")
        .dropna()
        .distinct()
        .withColumn("draw", hash_fraction("html", "text"))
    )
    with scratch_scope():
        features_df = limit_arrow_batch_size(pages_df).mapInArrow(
            _build_training_examples, "draw double, labels binary, features binary"
        )
        examples_df, num_nodes = materialize_with_metric(
            features_df, F.sum(length("labels"))
        )
        sample = (
            examples_df.filter(col("draw") * (num_nodes or 0) < max_nodes)
            .toArrow()
            .sort_by("draw")
        )
    labels = np.frombuffer(b"".join(sample["labels"].to_pylist()), bool)
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return BoostedTrees.fit(
        features.reshape(len(labels), len(features) // max(len(labels), 1)).T.copy(),
        labels,
    )


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each complete HTML page.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed
    blocks are joined in document order with a blank line. Null or empty HTML and pages without
    an article yield an empty string. All rows, including duplicates, and all other columns are
    preserved. No shuffle is required.
    """
    schema = pa.schema({"text": pa.string()})
    extracted_df = with_text_struct(
        pages_df,
        "text",
        column(html_col),
        lambda batch: {"text": extract_main_text_batch(batch, model)},
        schema,
    )
    return extracted_df.withColumn("text", col("text").text)


def extract_main_text_batch(pages: list[bytes], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = parse_pages(pages)
    tree = Tree(forest)
    blocks_by_page = [[] for _ in pages]
    selected_nodes = np.flatnonzero(
        decode(tree, model.log_odds(compute_node_features(tree)))
        & (tree.nodes.chars > 0)
    )
    for node, page in zip(selected_nodes.tolist(), tree.page[selected_nodes].tolist()):
        blocks_by_page[page].append(forest.texts[node])
    return [_BLOCK_SEPARATOR.join(blocks) for blocks in blocks_by_page]


def decode(tree: Tree, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds while including every ancestor of a selected node."""
    gains = log_odds.copy()
    for level in reversed(tree.levels):
        np.add.at(gains, tree.parent[level], np.maximum(gains[level], 0))
    is_selected = gains > 0
    for level in tree.levels:
        is_selected[level] &= is_selected[tree.parent[level]]
    return is_selected


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with each annotated page's node labels and features serialized as bytes."""
    for batch in batches:
        offset = 0
        for pages in iter_text_batches(batch["html"]):
            rows, forest = batch.slice(offset, len(pages)), parse_pages(pages)
            tree = Tree(forest)
            target_blocks = [_split_blocks(text) for text in rows["text"].to_pylist()]
            is_main_text = np.array(
                [
                    bool(text) and text in target_blocks[page]
                    for text, page in zip(forest.texts, tree.page)
                ]
            )
            labels, features = (
                tree.subtree_sums(is_main_text)[0] > 0,
                compute_node_features(tree).T,
            )
            serialized = [
                [chunk.tobytes() for chunk in np.split(values, tree.roots[1:])]
                for values in (labels, features)
            ]
            yield pa.record_batch(
                [rows["draw"], *serialized], ["draw", "labels", "features"]
            )
            offset += len(pages)


def _split_blocks(text: str) -> set[str]:
    return {" ".join(block.split()) for block in text.split(_BLOCK_SEPARATOR)}
