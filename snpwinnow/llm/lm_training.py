"""Train the recurrent network for one epoch over a corpus, using local updates and parameter averaging (Stich, 2019).

Documents are hash-partitioned into *shards* (the ``lesson`` column) with roughly equal token counts. Shards are
assigned to rounds round-robin, with about twice as many rounds as shards per round. Within a round, each shard trains
a *replica* of the network (the ``copy`` column), and the replicas are averaged by tree aggregation. A larger corpus
therefore gives both more sequential updates and more parallel tasks. The learning rate decays over the whole run.

The schedule depends only on the documents and the settings, not on how the documents are stored or partitioned.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snpwinnow.llm.kernels.gru import RecurrentModel
from snpwinnow.llm.kernels.texts import TextBatch
from snpwinnow.scratch import get_checkpoint_dir, releasing_shuffles
from snpwinnow.sources.storage import Storage

# Maximum number of replicas averaged per group in the tree aggregation.
FAN_IN = 32

_SHARD_SCHEMA = "copy long, symbols binary"
_REPLICA_SCHEMA = "copy long, n_tokens long, parameters binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. A replica reads about ``lesson_tokens`` tokens between averaging steps."""

    common_words: int = 2048
    endings: int = 1024
    n_classes: int = 32
    hidden: int = 16
    window: int = 16
    learning_rate: float = 0.03
    lesson_tokens: int = 1 << 20
    seed: int = 0


class TrainingSchedule(NamedTuple):
    """Assignment of shards to rounds: shard ``n`` trains replica ``n // n_rounds`` in round ``n % n_rounds``."""

    n_lessons: int
    n_rounds: int

    @classmethod
    def of(cls, n_tokens: int, settings: ModelSettings) -> Self:
        n_shards = max(1, math.ceil(n_tokens / settings.lesson_tokens))
        return cls(n_shards, min(n_shards, math.ceil(math.sqrt(2 * n_shards))))

    def rates(self, number: int, settings: ModelSettings) -> tuple[float, float]:
        """Return the learning rates at the start and end of round ``number``."""
        step = settings.learning_rate / self.n_rounds
        return step * (self.n_rounds - number), step * (self.n_rounds - number - 1)


def _concat_shard_documents(documents: pa.Table) -> pa.Table:
    symbols = TextBatch.of(documents.sort_by("version")["symbols"].combine_chunks()).raw
    return pa.table({"lesson": documents["lesson"][:1], "symbols": [symbols]})


def _build_training_shards(
    documents: DataFrame, schedule: TrainingSchedule
) -> DataFrame:
    """Return ``round, copy, symbols`` for each non-empty shard. Documents are deduplicated before repartitioning."""
    sharded = documents.distinct().selectExpr(
        "*", f"int(pmod(version, {schedule.n_lessons})) AS lesson"
    )
    grouped = sharded.repartitionById(schedule.n_lessons, "lesson").groupBy("lesson")
    return grouped.applyInArrow(
        _concat_shard_documents, "lesson int, symbols binary"
    ).selectExpr(
        f"lesson % {schedule.n_rounds} AS round",
        f"lesson div {schedule.n_rounds} AS copy",
        "symbols",
    )


def _train_replicas(
    model: RecurrentModel,
    parameters: np.ndarray,
    window: int,
    rates: tuple[float, float],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for replica_id, shard in zip(batch["copy"].to_pylist(), batch["symbols"]):
            symbols = np.frombuffer(shard.as_buffer(), "<u2")
            trained = model.train(parameters, symbols, window, rates)
            yield pa.record_batch(
                {
                    "copy": [replica_id],
                    "n_tokens": [len(symbols)],
                    "parameters": [trained.tobytes()],
                }
            )


def _average_replica_group(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by("copy")
    parameters = [
        np.frombuffer(replica.as_buffer(), np.float32)
        for replica in copies["parameters"]
    ]
    n_tokens = copies["n_tokens"].to_numpy()
    mean = np.average(parameters, axis=0, weights=n_tokens).astype(np.float32)
    return pa.table(
        {
            "copy": copies["parent"][:1],
            "n_tokens": [n_tokens.sum()],
            "parameters": [mean.tobytes()],
        }
    )


def _average_replicas(copies: DataFrame, n_replicas: int) -> np.ndarray:
    """Return the token-weighted mean of the replicas with ids below ``n_replicas``. Only the mean is collected."""
    while n_replicas > 1:
        grouped = copies.withColumn("parent", expr(f"copy div {FAN_IN}")).groupBy(
            "parent"
        )
        copies = grouped.applyInArrow(_average_replica_group, _REPLICA_SCHEMA)
        n_replicas = math.ceil(n_replicas / FAN_IN)
    (mean,) = copies.collect()
    return np.frombuffer(mean.parameters, np.float32)


def train_network(
    documents: DataFrame, n_tokens: int, model: RecurrentModel, settings: ModelSettings
) -> np.ndarray:
    """Return the parameters after one epoch over the distinct ``version, symbols`` rows (at most ``n_tokens`` tokens).

    Shards are written partitioned by round, so each round reads only its own partition, and losing an executor only
    requires retraining the replicas it held.
    """
    spark = documents.sparkSession
    schedule = TrainingSchedule.of(n_tokens, settings)
    parameters = model.initial_parameters(settings.seed)
    checkpoint_dir = get_checkpoint_dir(spark)
    storage = Storage(spark, checkpoint_dir)
    with releasing_shuffles(spark), storage.staging(checkpoint_dir) as staging_dir:
        _build_training_shards(documents, schedule).write.partitionBy("round").parquet(
            f"{staging_dir}/lessons"
        )
        for round_id in range(schedule.n_rounds):
            if storage.exists(path := f"{staging_dir}/lessons/round={round_id}"):
                train_fn = partial(
                    _train_replicas,
                    model,
                    parameters,
                    settings.window,
                    schedule.rates(round_id, settings),
                )
                replicas = (
                    spark.read.schema(_SHARD_SCHEMA)
                    .parquet(path)
                    .mapInArrow(train_fn, _REPLICA_SCHEMA)
                )
                parameters = _average_replicas(
                    replicas, math.ceil(schedule.n_lessons / schedule.n_rounds)
                )
    return parameters
