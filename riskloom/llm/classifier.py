"""A calibrated sparse linear text classifier, trained on the executors and applied without a shuffle."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from riskloom.functions.vectors import from_binary_cells, to_binary_cells
from riskloom.llm.arrays import to_list_array
from riskloom.llm.ftrl import Ftrl, fit_temperature, softmax
from riskloom.llm.staging import broadcast_value, staging
from riskloom.llm.text_features import (
    FEATURE_CHUNK_BYTES,
    N_FEATURES,
    Featurizer,
    SparseRows,
    tf_idf,
)
from riskloom.llm.words import chunks
from riskloom.runtime import collect_bounded

MAX_CLASSES = 256
CALIBRATE_EVERY = 5
SLOTS_PER_EXAMPLE = 4
DRAW_RANGE = 1 << 52
# Per-feature arrays are split into this many blocks, which are summed in parallel.
N_BLOCKS = 32
BLOCK_SCHEMA = "block bigint, numbers binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting weights on at most ``examples_per_class`` distinct texts per class, sampled by hash.

    Every fifth example is held out for calibration. In each of the ``epochs``, every task runs ``learner`` on about
    ``examples_per_task`` examples from the same starting state, and the resulting states are averaged.
    """

    examples_per_class: int = 5000
    epochs: int = 3
    examples_per_task: int = 2500
    learner: Ftrl = Ftrl()


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier with one row of ``weights`` per class. Model size is independent of corpus size."""

    classes: tuple[str, ...]
    featurize: Featurizer
    idf: np.ndarray
    weights: np.ndarray
    prior_shift: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = tf_idf(self.featurize(texts), self.idf)
        margins = np.column_stack(
            [
                np.bincount(rows, coefs[features] * values, len(texts))
                for coefs in self.weights
            ]
        )
        return margins / self.temperature + self.prior_shift

    def posteriors(self, texts: DataFrame) -> DataFrame:
        """Replace ``text``, which must be non-null, with ``posteriors``: the probabilities in ``classes`` order."""
        get_model = broadcast_value(texts.sparkSession, self)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compute_logits = get_model().logits
            for chunk in chunks(batches, FEATURE_CHUNK_BYTES):
                probs = softmax(compute_logits(chunk["text"]))
                column = to_list_array(
                    probs.ravel(), np.arange(len(probs) + 1) * probs.shape[1]
                )
                yield chunk.drop_columns("text").append_column("posteriors", column)

        posteriors_field = StructField("posteriors", ArrayType(DoubleType()))
        return texts.mapInArrow(
            predict_batches, StructType([*texts.drop("text").schema, posteriors_field])
        )


def fit_classifier(
    examples: DataFrame,
    featurize: Featurizer,
    config: TrainingConfig = TrainingConfig(),
) -> TextClassifier | None:
    """Fit a classifier that predicts ``label`` from ``text``, ignoring rows where either is null.

    Returns None if no rows remain. Document frequencies and class priors use all remaining rows, while the weights
    use a sample limited by ``config``. The model is independent of row order and partitioning.
    """
    examples = examples.select(
        F.col("text").cast("string"), F.col("label").cast("string")
    ).dropna()
    class_counts = dict(
        sorted(
            collect_bounded(examples.groupBy("label").count(), MAX_CLASSES, "classes")
        )
    )
    if not class_counts:
        return None
    idf = (
        np.log(
            (1 + sum(class_counts.values()))
            / (1 + _document_frequencies(examples, featurize))
        ).astype(np.float32)
        + 1
    )
    state = np.zeros((2, N_FEATURES, len(class_counts)), np.float32)
    model = TextClassifier(
        tuple(class_counts), featurize, idf, state[0].T, np.zeros(len(class_counts))
    )
    with staging(examples.sparkSession) as stage:
        sample, sample_counts = _sample_per_class(
            examples, model.classes, config.examples_per_class
        )
        sample, is_holdout = stage(sample), F.col("rank") % CALIBRATE_EVERY == 0
        n_shards = math.ceil(sample_counts.sum() / config.examples_per_task)
        shards = sample.where(~is_holdout).withColumn(
            "shard", F.expr(f"rank div {CALIBRATE_EVERY} % {n_shards}")
        )
        for epoch in range(config.epochs):
            state += (
                _sum_shard_updates(shards, model, state, config.learner, epoch)
                / n_shards
            )
        model = replace(
            model, weights=np.ascontiguousarray(config.learner.weights(*state).T)
        )
        holdout = model.posteriors(sample.where(is_holdout)).toArrow()
    logits = np.log(
        np.reshape(holdout["posteriors"].to_pylist(), (-1, len(class_counts))) + 1e-300
    )
    # Sampling rebalances the classes, so shift the logits to restore the true class priors.
    prior_shift = np.log(np.array(list(class_counts.values())) / sample_counts)
    return replace(
        model,
        temperature=fit_temperature(logits, holdout["code"].to_numpy()),
        prior_shift=prior_shift,
    )


def _document_frequencies(examples: DataFrame, featurize: Featurizer) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for chunk in chunks(batches, FEATURE_CHUNK_BYTES):
            counts += np.bincount(
                featurize(chunk["text"]).features, minlength=N_FEATURES
            )
        yield _split_into_blocks(counts)

    return _sum_blocks(
        examples.select("text").mapInArrow(count_features, BLOCK_SCHEMA), np.int64
    )


def _split_into_blocks(values: np.ndarray) -> pa.RecordBatch:
    cells = to_binary_cells(values.reshape(N_BLOCKS, -1), np.arange(N_BLOCKS + 1))
    return pa.record_batch({"block": np.arange(N_BLOCKS), "numbers": cells})


def _sum_blocks(blocks: DataFrame, dtype: type) -> np.ndarray:
    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            from_binary_cells(batch["numbers"], dtype).reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(matrix.sum(axis=0, dtype=np.float64) for matrix in matrices)
        yield pa.record_batch(
            {"block": pa.repeat(key[0], 1), "numbers": [total.astype(dtype).tobytes()]}
        )

    return from_binary_cells(
        blocks.groupBy("block")
        .applyInArrow(sum_group, BLOCK_SCHEMA)
        .toArrow()
        .sort_by("block")["numbers"],
        dtype,
    )


def _sample_per_class(
    examples: DataFrame, classes: tuple[str, ...], max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of distinct texts with their class ``code`` and in-class ``rank``, plus the per-class counts.

    A partial aggregation keeps the minimum hash in each of a fixed number of buckets, so no class is ever collected
    in full.
    """
    class_code = F.array_position(F.lit(list(classes)), F.col("label")).cast("int") - 1
    hashed = examples.select(
        "text",
        class_code.alias("code"),
        F.pmod(F.xxhash64("text"), F.lit(DRAW_RANGE)).alias("draw"),
    )
    buckets = hashed.groupBy(
        "code", F.col("draw") % (SLOTS_PER_EXAMPLE * max_per_class)
    ).agg(F.min("draw").alias("draw"))
    candidates = (
        buckets.select("code", "draw").toArrow().to_pandas().sort_values("draw")
    )
    selected = candidates.assign(rank=candidates.groupby("code").cumcount() + 1).query(
        f"rank <= {max_per_class}"
    )
    sample_keys = examples.sparkSession.createDataFrame(
        pa.Table.from_pandas(selected, preserve_index=False)
    )
    sample = (
        hashed.join(F.broadcast(sample_keys), ["code", "draw"])
        .select("text", "code", "rank")
        .distinct()
    )
    return sample, np.bincount(selected["code"])


def _sum_shard_updates(
    shards: DataFrame,
    model: TextClassifier,
    state: np.ndarray,
    learner: Ftrl,
    seed: int,
) -> np.ndarray:
    get_broadcast = broadcast_value(
        shards.sparkSession, (model.featurize, model.idf, state)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        featurize, idf, initial_state = get_broadcast()
        shard = shard.sort_by([("rank", "ascending"), ("code", "ascending")])
        inputs = _stack_features(
            chunks(shard.to_batches(), FEATURE_CHUNK_BYTES), featurize, idf
        )
        delta = (
            learner.advanced(initial_state, inputs, shard["code"].to_numpy(), seed)
            - initial_state
        )
        return pa.Table.from_batches([_split_into_blocks(delta)])

    return _sum_blocks(
        shards.groupBy("shard").applyInArrow(train_shard, BLOCK_SCHEMA), np.float32
    ).reshape(state.shape)


def _stack_features(
    batches: Iterable[pa.RecordBatch], featurize: Featurizer, idf: np.ndarray
) -> SparseRows:
    sparse_batches, n_rows = [], 0
    for batch in batches:
        rows, features, values = tf_idf(featurize(batch["text"]), idf)
        sparse_batches.append(
            ((rows + n_rows).astype(np.int32), features.astype(np.int32), values)
        )
        n_rows += len(batch)
    return SparseRows(*map(np.concatenate, zip(*sparse_batches, strict=True)))
