"""Train a toxicity classifier on labelled documents and use it to score full texts."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from sliceload.functions.sql import quoted
from sliceload.llm.batches import (
    Columns,
    select_id_and_text,
    as_id_column,
    map_batches,
    map_texts,
    text_chunk_bounds,
    iter_text_chunks,
    as_text_column,
)
from sliceload.llm.recurrent import (
    Adam,
    EmbeddingInputs,
    Weights,
    WindowBatch,
    compute_attention,
    compute_gradients,
    init_weights,
    embed_inputs,
    pooled_score,
)
from sliceload.llm.word_features import Vocabulary
from sliceload.llm.words import TokenizedTexts, concat_ranges
from sliceload.storage import materialize

_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most ``examples_per_label`` documents are sampled per label, by a hash of their id. Of those,
    as many untruncated texts are kept as fit within ``bytes_per_label``.
    """

    examples_per_label: int = 3000
    bytes_per_label: int = 6_000_000
    vocabulary_size: int = 8192
    embedding_size: int = 8
    hidden_size: int = 8
    steps: int = 300
    words_per_step: int = 8_000
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary and network weights, about 300 kB with the default configuration."""

    vocabulary: Vocabulary
    weights: Weights

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        np.savez(stream, keys=self.vocabulary.keys, **self.weights)
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ToxicityModel:
        arrays = dict(np.load(io.BytesIO(data)).items())
        return cls(Vocabulary(arrays.pop("keys")), arrays)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedTexts(texts, folded=True)
        rows, inputs = self.vocabulary.encode(words)
        embeddings = embed_inputs(self.weights, inputs)
        windows = WindowBatch.covering(rows, words.counts)
        attn_sums, weighted_sums = np.empty((2, len(windows.text)))
        for start in range(0, len(windows.text), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            attn, values = compute_attention(self.weights, embeddings, windows[batch])
            attn_sums[batch], weighted_sums[batch] = attn.sum(axis=0), (
                attn * values
            ).sum(axis=0)
        offsets = np.flatnonzero(np.diff(windows.text, prepend=-1))
        return {
            "score": pooled_score(
                np.add.reduceat(attn_sums, offsets),
                np.add.reduceat(weighted_sums, offsets),
            ),
            "worst_window_score": np.maximum.reduceat(
                pooled_score(attn_sums, weighted_sums), offsets
            ),
            "n_windows": np.bincount(windows.text),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Sampling is distributed and training runs in one task; only the model is collected to the driver.
    Null ids, null or invalid labels, and labels without a matching document are ignored. An id with
    both labels counts as toxic, an id with several texts uses the lexicographically smallest, and
    texts are deduplicated per label.
    If either class has no examples, training is skipped and every text scores close to 0.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    labelled_ids = materialize(
        labels.select(
            as_id_column(id_col).alias("doc_id"), col(quoted(label_col)).cast("int")
        )
        .toDF("doc_id", "label")
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id", lit(config.seed)))
    )
    clean_ids, toxic_ids = (
        labelled_ids.where(col("label") == label)
        .orderBy("draw")
        .limit(config.examples_per_label)
        for label in (0, 1)
    )
    sampled_docs = texts.join(broadcast(clean_ids.union(toxic_ids)), "doc_id")
    sample = sampled_docs.groupBy("draw", "label").agg(F.min("text").alias("text"))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield {
            "model": [
                train(*_select_training_examples(batches, config), config).to_bytes()
            ]
        }

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw")
    if model_rows := map_batches(
        sorted_sample, train_partition, "model binary"
    ).collect():
        return ToxicityModel.from_bytes(model_rows[0].model)
    return train(*_select_training_examples([], config), config)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``worst_window_score`` and ``n_windows`` for each input row.

    The score ranges from 0 to 1, pools all overlapping windows of the untruncated text, and is
    independent of other rows. Null and empty texts score close to 0. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces an empty result.
    """
    return map_texts(
        select_id_and_text(docs, id_col, text_col),
        lambda batch: {"doc_id": batch["doc_id"], **model.score(batch["text"])},
        "doc_id long, score double, worst_window_score double, n_windows long",
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged and without a shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(texts[start:end])["score"]
            for start, end in text_chunk_bounds(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.where(score(as_text_column(text_col)) < threshold)


def _select_training_examples(
    batches: Iterable[pa.RecordBatch], config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return texts and labels within the byte budget, dropping near-duplicates by MinHash."""
    examples = {}
    remaining_bytes = [config.bytes_per_label] * 2
    for batch in iter_text_chunks(batches):
        shingles, offsets = TokenizedTexts(batch["text"]).shingles(5)
        min_hashes = np.minimum.reduceat(shingles, offsets[:-1]).tolist()
        for text, label, key in zip(
            batch["text"], batch["label"].to_pylist(), min_hashes, strict=True
        ):
            if (
                label,
                key,
            ) not in examples and text.as_buffer().size <= remaining_bytes[label]:
                examples[label, key] = text.as_py()
                remaining_bytes[label] -= text.as_buffer().size
    labels = np.array([label for label, _ in examples], np.int64)
    return pa.array(examples.values(), pa.string()), labels


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on in-memory examples. Training is deterministic."""
    words = TokenizedTexts(texts, folded=True)
    vocabulary, log_ratios = Vocabulary.select(words, labels, config.vocabulary_size)
    weights = init_weights(
        log_ratios, config.embedding_size, config.hidden_size, config.seed
    )
    if len(set(labels)) < 2:
        return ToxicityModel(vocabulary, weights)

    rows, inputs = vocabulary.encode(words)
    rng = np.random.default_rng(config.seed)
    optimiser = Adam(weights)
    sampling_probs = (np.array([0.65, 0.35]) / np.bincount(labels))[labels]
    for step in range(config.steps):
        batch_idx = rng.choice(len(labels), 64, p=sampling_probs)
        batch_idx = batch_idx[
            : 1 + np.cumsum(words.counts[batch_idx]).searchsorted(config.words_per_step)
        ]
        word_idx = concat_ranges(words.bounds[batch_idx], words.counts[batch_idx])
        batch_rows, batch_inputs = _prune_unused_inputs(rows[word_idx], inputs)
        windows = WindowBatch.covering(batch_rows, words.counts[batch_idx])
        _, gradients = compute_gradients(
            weights, batch_inputs, windows, *_build_bags(labels[batch_idx])
        )
        lr = config.learning_rate * min(1, 2 * (1 - step / config.steps))
        optimiser.step(gradients, dict.fromkeys(weights, lr) | {"embedding": lr / 10})
    return ToxicityModel(vocabulary, weights)


def _prune_unused_inputs(
    rows: np.ndarray, inputs: EmbeddingInputs
) -> tuple[np.ndarray, EmbeddingInputs]:
    """Drop the input rows not referenced by ``rows``, except row 0, and reindex the rest."""
    is_used = np.bincount(np.append(rows, 0), minlength=inputs.n_rows) > 0
    new_idx = np.cumsum(is_used) - 1
    keep_mask = is_used[inputs.row]
    fields = (
        new_idx[inputs.row[keep_mask]],
        inputs.feature[keep_mask],
        inputs.is_ngram[keep_mask],
    )
    return new_idx[rows], EmbeddingInputs(int(is_used.sum()), *fields)


def _build_bags(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the membership matrix and labels of the multiple-instance learning bags.

    Each text forms its own bag. Every fourth text is also pooled with all clean texts, so the model
    learns to detect a toxic passage within a long document.
    """
    singleton_bags = np.eye(len(labels))
    diluted_bags = np.maximum(singleton_bags[::4], labels == 0)
    return np.concatenate([singleton_bags, diluted_bags]), np.concatenate(
        [labels, labels[::4]]
    )
