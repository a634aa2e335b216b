"""Score documents for quality with supervised subword embeddings.

Words and character n-grams are hashed into buckets, each with a learned
vector. A word that repeats the one before it also counts as one special token,
whatever the word. A document is the average of its vectors, followed by a
softmax over the classes. The vectors and the output layer are fitted by stochastic gradient
descent on a bounded sample of labelled documents. With the model fixed, a
bucket adds one number to the score, so a text is scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplewatch.llm.samples import MAX_ROWS, held_out, labelled_sample
from ripplewatch.llm.texts import Texts, slices, sums, texts_of

BUCKET_BITS = 16
DIMENSIONS = 8
REPEAT = 0  # bucket of the token for a repeated word
NGRAMS = (3, 4)  # bytes of UTF-8
EPOCHS = 6
THRESHOLD = 0.3


def _features(part: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words, then of n-grams inside words, with their bounds by document."""
    shift = np.uint64(64 - BUCKET_BITS)
    words, spans = part.words(), part.spans()
    codes, owner = spans(words.starts, words.ends), words.owner()
    yield (codes >> shift).astype(np.int64), words.first
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    yield np.full(len(again), REPEAT), np.searchsorted(again, words.first)
    for width in NGRAMS:
        ends = np.repeat(words.ends, words.ends - words.starts)
        place = np.arange(len(ends)) + np.repeat(
            words.starts - np.cumsum(words.ends - words.starts) + (words.ends - words.starts), words.ends - words.starts
        )
        starts = place[place + width <= ends]
        grams = spans.windows(width)
        yield (grams[starts] >> shift).astype(np.int64), np.searchsorted(starts, part.offsets)


@dataclass
class SubwordModel:
    """What a bucket adds to the log-odds of class 1, and the constant."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        found = [np.empty(0)]
        for _, _, part in slices(texts):
            total, count = np.zeros(len(part)), np.zeros(len(part))
            for buckets, bounds in _features(part):
                total += sums(self.weights[buckets], bounds)
                count += np.diff(bounds)
            found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30))))
        return np.concatenate(found)


def fit_subword_model(texts: Texts, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> SubwordModel:
    """Fit the embeddings and the softmax layer. Reruns on equal rows agree."""
    docs = []
    for _, _, part in slices(texts):
        parts = list(_features(part))
        for row in range(len(part)):
            buckets = np.concatenate([b[bounds[row] : bounds[row + 1]] for b, bounds in parts])
            ids, counts = np.unique(buckets, return_counts=True)
            docs.append((ids, (counts / max(1, len(buckets))).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    # Steps shrink with the squares of a bucket's past gradients, as rare buckets need larger ones.
    seen_vectors, seen_output = np.full(len(vectors), 1e-8, np.float32), np.full(output.shape, 1e-6, np.float32)
    for epoch in range(epochs):
        rate = 0.3 * (1 - epoch / epochs)
        for row in rng.permutation(len(docs)):
            ids, share = docs[row]
            mean = share @ vectors[ids]
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[row]] -= 1
            back = output @ error
            step = np.outer(mean, error)
            seen_output += step**2
            output -= rate * step / np.sqrt(seen_output)
            bias -= 0.1 * rate * error
            seen_vectors[ids] += share**2 * float(back @ back) / DIMENSIONS
            vectors[ids] -= (rate * share / np.sqrt(seen_vectors[ids]))[:, None] * back
    return SubwordModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(docs: DataFrame, model, column: str = "score", text: str = "text") -> DataFrame:
    """All documents with the model's chance of class 1, over whole texts.
    Null and empty texts get the score of a text without words."""
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(column, pa.array(shared.value.scores(texts_of(batch.column(text))), pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = THRESHOLD, max_rows: int = MAX_ROWS
) -> DataFrame:
    """All documents with ``held_out``, ``score`` (chance of good quality) and
    ``predicted``; input columns of those names are replaced.

    The model sees only the text. It is fitted on at most ``max_rows`` labelled
    documents; without labels of both classes every document scores 0.5.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    classes = sample["label"].to_numpy()
    if len(np.unique(classes)) < 2:
        model = SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    else:
        model = fit_subword_model(texts_of(sample["text"]), classes)
    scored = score_texts(docs.drop("held_out", "predicted"), model)
    return scored.withColumns({"held_out": held_out(), "predicted": (F.col("score") >= threshold).cast("int")})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fold, the chance that it is of good quality, and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, labels).select("doc_id", "held_out", "score", "predicted")
