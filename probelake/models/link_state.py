"""Fit a two-state Gilbert-Elliott packet loss model across all targets using Baum-Welch.

The standard forward-backward pass processes a whole sequence in one task. Here each subsequence
is summarized as a stack of transfer matrices (a "transfer"): one 2x2 state-to-state likelihood
matrix, plus eight that weight each path by its count of one transition type (outcome, from, to).
Transfer multiplication is associative, so a run of identical outcomes is computed by
exponentiation, chunks are reduced in parallel, and a target's result is the product of its chunk
transfers. The result is exact, not an approximation.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from probelake.operators.ordering import CHUNK, Order
from probelake.operators.outages import probe_segments
from probelake.operators.streaks import is_loss
from probelake.sources.scratch import materialize, scratch_scope

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES = ("good", "bad")

_TRANSFER_SHAPE = (9, 2, 2)


class LinkModel(NamedTuple):
    """Initial, state-switch and packet loss probabilities for each of `STATES`."""

    start_prob: np.ndarray
    switch_prob: np.ndarray
    loss_prob: np.ndarray


INITIAL_MODEL = LinkModel(
    np.array([0.5, 0.5]), np.array([0.01, 0.1]), np.array([0.01, 0.6])
)


def fit_link_model(
    log: DataFrame, iterations: int = 5, model: LinkModel = INITIAL_MODEL
) -> DataFrame:
    """Run ``iterations`` Baum-Welch updates of ``model`` on all targets' probes and return one row per state."""
    with scratch_scope():
        chunks = materialize(_run_length_encode(log))
        for _ in range(iterations):
            model = _reestimate(model, _expected_counts(chunks, model))
    return log.sparkSession.createDataFrame(
        pa.table({"state": STATES, **model._asdict()})
    )


def _run_length_encode(log: DataFrame) -> DataFrame:
    """Collect each chunk's ordered run lengths, negated for losses. A target's first probe is stored separately."""
    is_first = col("previous_value").isNull()
    steps = col("probes") - is_first.cast("int")
    run = struct("first_seq", when(is_loss(), -steps).otherwise(steps).alias("steps"))
    return (
        Order(("target",), "first_seq")
        .with_chunk(probe_segments(log))
        .groupBy("target", CHUNK)
        .agg(
            F.max(is_first & is_loss()).alias("begins_lost"),
            sort_array(collect_list(run))["steps"].alias("runs"),
        )
    )


def _expected_counts(chunks: DataFrame, model: LinkModel) -> np.ndarray:
    """Run the E-step: return 4 initial (outcome, state) counts, then 8 transition counts, summed over targets."""
    transfer_schema = (
        f"target string, {CHUNK} bigint, begins_lost boolean, transfer array<double>"
    )
    counts = (
        chunks.mapInArrow(partial(_chunk_transfers, model=model), transfer_schema)
        .repartition("target")
        .sortWithinPartitions("target", CHUNK)
        .mapInArrow(partial(_target_counts, model=model), "counts array<double>")
    )
    return np.array(
        counts.select(*[F.sum(col("counts")[index]) for index in range(12)])
        .fillna(0)
        .first()
    )


def _reestimate(model: LinkModel, counts: np.ndarray) -> LinkModel:
    initial_counts = counts[:4].reshape(2, 2)
    step_counts = counts[4:].reshape(2, 2, 2)
    transition_counts = step_counts.sum(axis=0)
    emission_counts = initial_counts + step_counts.sum(axis=1)

    def safe_divide(
        numerator: np.ndarray, denominator: np.ndarray, fallback: np.ndarray
    ) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=fallback.copy(), where=denominator > 0
        )

    return LinkModel(
        safe_divide(initial_counts.sum(axis=0), initial_counts.sum(), model.start_prob),
        safe_divide(
            transition_counts[[0, 1], [1, 0]],
            transition_counts.sum(axis=1),
            model.switch_prob,
        ),
        safe_divide(emission_counts[1], emission_counts.sum(axis=0), model.loss_prob),
    )


def _chunk_transfers(
    batches: Iterator[pa.RecordBatch], model: LinkModel
) -> Iterator[pa.RecordBatch]:
    slice_size = 64
    for batch in batches:
        run_lengths = np.unique(batch["runs"].flatten())
        transfer_lookup = _run_transfers(run_lengths, model)
        for offset in range(0, len(batch), slice_size):
            rows = batch.slice(offset, slice_size)
            run_transfers = transfer_lookup[
                np.searchsorted(run_lengths, rows["runs"].flatten())
            ]
            segment_ids = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows["runs"])
            )
            products = _segment_products(run_transfers, segment_ids).reshape(
                len(rows), -1
            )
            yield rows.drop_columns("runs").append_column(
                "transfer", pa.array(list(products))
            )


def _target_counts(
    batches: Iterator[pa.RecordBatch], model: LinkModel
) -> Iterator[pa.RecordBatch]:
    """Multiply each target's sorted chunk transfers and sum the expected counts.

    The last target in a batch is carried over because it may continue in the next batch.
    """
    counts = np.zeros(12)
    targets = np.empty(0, object)
    begins_lost = np.empty(0, bool)
    transfers = np.empty((0, *_TRANSFER_SHAPE))
    for batch in batches:
        targets = np.concatenate([targets, batch["target"]])
        begins_lost = np.concatenate([begins_lost, batch["begins_lost"]])
        transfers = np.concatenate(
            [transfers, np.reshape(batch["transfer"].flatten(), (-1, *_TRANSFER_SHAPE))]
        )
        is_new_target = np.append(True, targets[1:] != targets[:-1])
        begins_lost = begins_lost[is_new_target]
        transfers = _segment_products(transfers, np.cumsum(is_new_target))
        counts += _posterior_counts(transfers[:-1], begins_lost[:-1], model)
        targets = targets[-1:]
        begins_lost = begins_lost[-1:]
        transfers = transfers[-1:]
    yield pa.record_batch(
        {"counts": [counts + _posterior_counts(transfers, begins_lost, model)]}
    )


def _posterior_counts(
    transfers: np.ndarray, begins_lost: np.ndarray, model: LinkModel
) -> np.ndarray:
    first_probe_prob = model.start_prob * np.where(
        begins_lost[:, None], model.loss_prob, 1 - model.loss_prob
    )
    counts_by_initial_state = first_probe_prob[:, None] * transfers.sum(axis=3)
    counts_by_initial_state /= counts_by_initial_state[:, 0].sum(axis=1)[:, None, None]
    initial_counts = [
        counts_by_initial_state[begins_lost == lost, 0].sum(axis=0)
        for lost in (False, True)
    ]
    return np.concatenate(
        [*initial_counts, counts_by_initial_state[:, 1:].sum(axis=(0, 2))]
    )


def _run_transfers(run_lengths: np.ndarray, model: LinkModel) -> np.ndarray:
    """Compute the transfer for each signed run length using exponentiation by squaring."""
    transition_matrix = np.where(
        np.eye(2, dtype=bool),
        1 - model.switch_prob[:, None],
        model.switch_prob[:, None],
    )
    step_transfers = np.zeros((2, *_TRANSFER_SHAPE))
    for lost, emission_prob in enumerate([1 - model.loss_prob, model.loss_prob]):
        step_transfers[lost, 0] = transition_matrix * emission_prob
        step_transfers[lost, 1 + 4 * lost : 5 + 4 * lost] = step_transfers[
            lost, 0
        ] * np.eye(4).reshape(4, 2, 2)
    base = step_transfers[(run_lengths < 0).astype(int)]
    exponents = np.abs(run_lengths)
    result = np.zeros_like(base)
    result[:, 0] = np.eye(2)
    while exponents.any():
        is_odd = exponents % 2 == 1
        result[is_odd] = _multiply_transfers(result[is_odd], base[is_odd])
        exponents //= 2
        is_active = exponents > 0
        base[is_active] = _multiply_transfers(base[is_active], base[is_active])
    return result


def _segment_products(transfers: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Compute the ordered product of each segment's transfers by pairwise tree reduction."""
    while (same_segment := segment_ids[:-1] == segment_ids[1:]).any():
        rank = np.arange(len(segment_ids)) - np.searchsorted(segment_ids, segment_ids)
        keep_mask = rank % 2 == 0
        left_idx = np.flatnonzero(keep_mask[:-1] & same_segment)
        transfers[left_idx] = _multiply_transfers(
            transfers[left_idx], transfers[left_idx + 1]
        )
        transfers = transfers[keep_mask]
        segment_ids = segment_ids[keep_mask]
    return transfers


def _multiply_transfers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply transfers, applying the product rule to the count matrices.

    Only ratios matter, so the result is rescaled to prevent underflow.
    """
    product = left @ right[:, :1]
    product[:, 1:] += left[:, :1] @ right[:, 1:]
    return product / product[:, :1].max(axis=(2, 3), keepdims=True)
