"""Distributed autoencoder training and scoring over the sequences of all receivers.

Training is full-batch, and the loss is a sum over sequences, so each step is one Spark job:
broadcast the weights, compute a partial sum per task, and aggregate the partial sums. The
sequences are not shuffled; only vectors the size of the weights are transferred.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skysieve.models.networks import Networks
from skysieve.models.shards import collect_partial_sums, sum_vectors
from skysieve.operators.sequences import SEQUENCES_PER_BATCH, build_sequence_batches
from skysieve.schema import SEQUENCE_LENGTH
from skysieve.sources.sinks import parquet_writer
from skysieve.storage import create_local_table, glob_paths, staged

log = logging.getLogger(__name__)

# About twenty seconds of work per task. Every task returns a gradient, so the task count is
# capped and very large tables get larger tasks instead.
EPOCHS_PER_TASK = 50_000
MAX_TASKS_PER_CORE = 16


class TooFewEpochs(ValueError):
    """Raised when no receiver has enough complete epochs to form a training sequence."""

    def __init__(self, length: int):
        super().__init__(
            f"training needs a receiver with more than {length} complete epochs"
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Sequence length, number of steps, Adam hyperparameters and gradient precision."""

    length: int = SEQUENCE_LENGTH
    steps: int = 10
    rate: float = 1e-3
    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8
    precision: str = "float32"


@dataclass(frozen=True)
class TrainingState:
    """Training state after ``step`` updates, including the losses before each update."""

    networks: Networks
    moments: np.ndarray
    losses: tuple[tuple[float, ...], ...] = ()
    n_sequences: int = 0

    @classmethod
    def start(cls, networks: Networks) -> Self:
        """Return the initial state, before the first update."""
        return cls(networks, np.zeros((2, len(networks.weights))))

    @property
    def step(self) -> int:
        """The number of losses recorded so far."""
        return len(self.losses)

    def record(self, totals: np.ndarray) -> Self:
        """Record the mean losses, given ``Networks.totals`` summed over all sequences."""
        losses = tuple((totals[len(self.networks.weights) : -1] / totals[-1]).tolist())
        return replace(self, losses=(*self.losses, losses), n_sequences=int(totals[-1]))

    def update(self, totals: np.ndarray, settings: TrainingSettings) -> Self:
        """Record the losses and apply one Adam update (Kingma and Ba, ICLR 2015)."""
        weights = self.networks.weights
        gradient = totals[: len(weights)] / totals[-1]
        betas = np.array(settings.betas)[:, None]
        moments = betas * self.moments + (1 - betas) * np.stack(
            [gradient, gradient * gradient]
        )
        m_hat, v_hat = moments / (1 - betas ** (self.step + 1))
        weights = weights - settings.rate * m_hat / (np.sqrt(v_hat) + settings.epsilon)
        updated = self.networks.with_weights(weights)
        return replace(self.record(totals), networks=updated, moments=moments)

    def to_bytes(self) -> bytes:
        """Serialize the state as a single vector of doubles."""
        parts = (self.networks.weights, self.moments, [self.n_sequences], self.losses)
        return np.concatenate([np.ravel(part) for part in parts]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, template: Networks) -> Self:
        """Deserialize the output of ``to_bytes``, using the architecture of ``template``."""
        n_weights = len(template.weights)
        offsets = np.cumsum([n_weights, 2 * n_weights, 1])
        weights, moments, count, losses = np.split(np.frombuffer(data), offsets)
        history = tuple(map(tuple, losses.reshape(-1, len(template.names)).tolist()))
        return cls(
            template.with_weights(weights),
            moments.reshape(2, n_weights),
            history,
            int(count[0]),
        )


def build_balanced_batches(
    inputs: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build sequence batches from materialized ``inputs``, partitioned evenly across tasks."""
    n_epochs = inputs.count()
    n_cores = inputs.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = min(
        math.ceil(n_epochs / (n_cores * EPOCHS_PER_TASK)), MAX_TASKS_PER_CORE
    )
    n_partitions = max(
        min(n_cores * tasks_per_core, n_epochs // SEQUENCES_PER_BATCH), 1
    )
    return build_sequence_batches(inputs, length, n_partitions)


def stage_training_batches(
    inputs: DataFrame, length: int = SEQUENCE_LENGTH
) -> AbstractContextManager[DataFrame]:
    """Stage the balanced batches for a ``with`` block, since every training step reads them."""
    return staged(build_balanced_batches(inputs, length))


def train(
    batches: DataFrame,
    networks: Networks,
    settings: TrainingSettings = TrainingSettings(),
    checkpoint_dir: str | None = None,
) -> TrainingState:
    """Train ``networks`` on batches from ``stage_training_batches``, logging each step's loss.

    If ``checkpoint_dir`` is set, the state is saved after every update, and a later call with the
    same sequences and initial weights resumes from the last completed update.
    """
    state = TrainingState.start(networks)
    store = checkpoint_dir and _CheckpointStore(
        batches.sparkSession, checkpoint_dir, networks, settings
    )
    if store and (checkpoint := store.latest()):
        initial_state = evaluate_losses(batches, state, settings)
        losses_match = np.allclose(
            initial_state.losses[0], checkpoint.losses[0], rtol=1e-10, atol=0
        )
        if losses_match and initial_state.n_sequences == checkpoint.n_sequences:
            log.info("resuming after update %d", checkpoint.step)
            state = checkpoint

    while state.step < settings.steps:
        state = state.update(
            _compute_totals(batches, state.networks, settings, True), settings
        )
        for name, loss in zip(networks.names, state.losses[-1]):
            log.info(
                "%s step %d of %d: loss %.6f", name, state.step, settings.steps, loss
            )
        if store:
            store.save(state)
    return state


def evaluate_losses(
    batches: DataFrame,
    state: TrainingState,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingState:
    """Record the losses for the current weights without updating the weights."""
    return state.record(_compute_totals(batches, state.networks, settings, False))


def loss_curve(spark: SparkSession, state: TrainingState) -> DataFrame:
    """Return the ``loss`` per ``network`` and ``step``, the number of updates applied so far."""
    rows = (
        (name, step, state.n_sequences, loss)
        for step, losses in enumerate(state.losses)
        for name, loss in zip(state.networks.names, losses)
    )
    return create_local_table(
        spark, rows, "network string, step int, n_sequences bigint, loss double"
    )


def reconstruction_errors(batches: DataFrame, networks: Networks) -> DataFrame:
    """Return one row per epoch that has a sequence, with ``<network>_error`` for each network."""

    def score_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(networks.errors, record_batches)

    return batches.mapInArrow(score_partition, networks.errors_schema(batches))


def _compute_totals(
    batches: DataFrame,
    networks: Networks,
    settings: TrainingSettings,
    with_gradient: bool,
) -> np.ndarray:
    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = networks.totals(record_batches, settings.precision, with_gradient)
        partition_id = TaskContext.get().partitionId()
        yield pa.record_batch({"shard": [partition_id], "total": [total.tobytes()]})

    partials = batches.mapInArrow(sum_partition, "shard bigint, total binary")
    partial_sums = collect_partial_sums(partials, batches.rdd.getNumPartitions())
    if not len(partial_sums) or not (totals := sum_vectors(partial_sums))[-1]:
        raise TooFewEpochs(settings.length)
    return totals


class _CheckpointStore:
    """Stores training checkpoints as sequentially numbered Parquet directories."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: Networks,
        settings: TrainingSettings,
    ):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.steps = settings.steps
        self.recipe = repr((start.names, start.n_inputs, replace(settings, steps=0)))
        success_markers = glob_paths(spark, f"{folder}/entry=*/_SUCCESS")
        self.entry = max(
            (int(path.split("/")[-2].split("=")[1]) for path in success_markers),
            default=0,
        )

    def latest(self) -> TrainingState | None:
        """Load the last committed checkpoint if its config matches and it is within the step limit."""
        if not self.entry:
            return None
        row = self.spark.read.parquet(f"{self.folder}/entry={self.entry}").first()
        if row["recipe"] != self.recipe or row["step"] > self.steps:
            return None
        return TrainingState.from_bytes(row["state"], self.start)

    def save(self, state: TrainingState) -> None:
        self.entry += 1
        row = {
            "recipe": [self.recipe],
            "step": [state.step],
            "state": [state.to_bytes()],
        }
        writer = parquet_writer(self.spark.createDataFrame(pa.table(row)))
        writer.parquet(f"{self.folder}/entry={self.entry}")
