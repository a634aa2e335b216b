"""Score documents for toxicity with a convolutional text classifier.

Each word is hashed to an embedding. Filters of several widths slide over the
words, and each keeps its highest response anywhere in the text, so a short
insult counts however long the document is. One output unit turns the responses
into a chance. Everything is fitted on the whole texts of all labelled documents:
Spark adds up the gradient over them, and the driver holds only the model. A
word's first embedding entry starts from how much more often toxic documents
surely hold it, and a word that no labelled document holds has no effect.
Thresholds are then calibrated for each language, on all labelled documents too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.llm.blocks import stored
from ripplewatch.llm.quality_classifier import score_texts
from ripplewatch.llm.samples import held_out, labelled_texts
from ripplewatch.llm.texts import LETTERS_DIGITS, Texts, slices, texts_of
from ripplewatch.session import new_work_dir

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
PLACES = [(width, k) for width in WIDTHS for k in range(width)]  # the words that a filter of each width sees
EPOCHS = 8
STEP = 0.2  # of filters, floors, outputs and bias, at first
WORD_STEP = 5.0  # of embeddings, at first
THRESHOLD = 0.5
STEPS = np.linspace(0.05, 0.95, 91)  # thresholds that are tried for a language
RUN_WORDS = 100_000  # words worked on at once; a longer document is worked on alone
# Sums over documents are sums of whole numbers, so they do not depend on how rows are dealt to tasks.
UNIT = 1 << 24
UNITS = len(WIDTHS) * FILTERS
DENSE = 1 + 2 * UNITS  # cells of a gradient before those of the tables: bias, outputs, floors


def _words(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a slice's lower-case words, and their bounds by document."""
    lowered = part.lowered()
    words = lowered.words(LETTERS_DIGITS)
    return (lowered.spans()(words.starts, words.ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.first


@dataclass
class ConvolutionModel:
    vectors: np.ndarray  # bucket, dimension
    filters: np.ndarray  # place, dimension, filter
    floors: np.ndarray  # width, filter
    output: np.ndarray  # width, filter
    bias: float

    def tables(self) -> np.ndarray:
        """A word's share of each filter's response at each place, computed once per worker."""
        if not hasattr(self, "_tables"):
            self._tables = np.stack([self.vectors @ f for f in self.filters])
        return self._tables

    def peaks(self, buckets: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each width: its number, the documents that are long enough, each filter's
        response at every word, and its highest one in each of these documents."""
        tables, counts = self.tables(), np.diff(first)
        for i, width in enumerate(WIDTHS):
            n, long = len(buckets) - width + 1, np.flatnonzero(counts >= width)
            if not len(long):
                continue
            response = sum(tables[p][buckets[k : k + n]] for p, (w, k) in enumerate(PLACES) if w == width)
            # Reduce from each document's first window to its last; what lies between belongs to no one.
            bounds = np.stack([first[long], first[long + 1] - width + 1], 1).ravel()
            bounds = bounds[:-1] if bounds[-1] >= n else bounds
            yield i, long, response, np.maximum.reduceat(response, bounds, axis=0)[::2]

    def chances(self, buckets: np.ndarray, first: np.ndarray, peaks=None) -> np.ndarray:
        """Chance of toxicity of each document, from its words."""
        logits = np.full(len(first) - 1, self.bias, np.float64)
        for i, long, _, highest in self.peaks(buckets, first) if peaks is None else peaks:
            logits[long] += (np.maximum(highest + self.floors[i], 0) * self.output[i]).sum(1)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def scores(self, texts: Texts) -> np.ndarray:
        """Chance of toxicity of each text, whole."""
        return np.concatenate([np.empty(0), *[self.chances(*_words(part)) for _, _, part in slices(texts)]])

    def gradient(self, buckets: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the loss over these documents changes with the bias, the outputs, the
        floors and the tables, as numbered cells and values."""
        peaks = list(self.peaks(buckets, first))
        error = (self.chances(buckets, first, peaks) - labels) * weights[labels]
        cells, values = [np.zeros(len(error), np.int64)], [error]
        for i, long, response, highest in peaks:
            doc, unit = np.nonzero(highest + self.floors[i] > 0)
            high, wrong = (highest + self.floors[i])[doc, unit], error[long[doc]]
            back = wrong * self.output[i, unit]
            own = 1 + i * FILTERS + unit
            cells += [own, own + UNITS]
            values += [wrong * high, back]
            starts, ends = first[long[doc]], first[long[doc] + 1] - WIDTHS[i] + 1
            place = np.array([s + response[s:e, f].argmax() for s, e, f in zip(starts, ends, unit)], np.int64)
            for p, (width, k) in enumerate(PLACES):
                if width == WIDTHS[i]:
                    cells.append(DENSE + (p * BUCKETS + buckets[place + k].astype(np.int64)) * FILTERS + unit)
                    values.append(back)
        return np.concatenate(cells), np.concatenate(values)


def training_words(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``words`` (their buckets), ``label`` and ``lang`` of every labelled document, from a table in the shared folder."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, part in slices(texts_of(batch.column("text"))):
                buckets, first = _words(part)
                rows = batch.slice(low, high - low)
                words = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(buckets, pa.int32()))
                yield pa.record_batch([words, rows.column("label"), rows.column("lang")], ["words", "label", "lang"])

    rows = labelled_texts(docs, labels, label).mapInArrow(describe, "words array<int>, label int, lang string")
    return stored(rows, f"{new_work_dir(docs.sparkSession, 'toxicity')}/words")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of a batch, a bounded number of words at once: the first one's row, words, bounds and labels."""
    words, labels = batch.column("words"), batch.column("label").to_numpy()
    buckets, offsets = words.flatten().to_numpy(), words.offsets.to_numpy()
    offsets, at = offsets - offsets[0], 0
    while at < len(labels):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_WORDS, side="right")) - 1)
        yield at, buckets[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], labels[at:to]
        at = to


def summed(rows: DataFrame, part: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Sums by cell over all documents, of the cells and whole values that ``part``
    gives for the words, bounds and labels of some; no more than the model has."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, buckets, first, labels in _runs(batch):
                cells, values = part(buckets, first, labels)
                yield pa.record_batch([pa.array(cells, pa.int64()), pa.array(values, pa.int64())], ["cell", "value"])

    found = rows.mapInArrow(sums, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    found = found.sort_by("cell")
    return found["cell"].to_numpy(), found["value"].to_numpy()


def _held(buckets: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents by class and word; those by class stand in the cells after them."""
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    pairs = np.unique(owner * BUCKETS + buckets)
    cells = np.concatenate([labels[pairs // BUCKETS] * BUCKETS + pairs % BUCKETS, 2 * BUCKETS + labels])
    return np.unique(cells, return_counts=True)


def fit_convolutions(rows: DataFrame, epochs: int = EPOCHS, seed: int = 1) -> ConvolutionModel | None:
    """Fit embeddings, filters and output on ``training_words``; None without both
    classes, which count alike whatever their sizes. Reruns on equal rows agree."""
    cells, counts = summed(rows, _held)
    held = np.zeros(2 * BUCKETS + 2)
    held[cells] = counts
    classes, held = held[2 * BUCKETS :], held[: 2 * BUCKETS].reshape(2, BUCKETS)
    if not classes.all():
        return None
    rates = (held + 0.5) / (classes[:, None] + 1)
    # The lower bound of the log-odds: a word in a few toxic texts may be there by chance.
    odds = np.log(rates[1] / rates[0]) - 2 * np.sqrt((1 / (held + 0.5)).sum(0))
    seen, total = held.sum(0), classes.sum()

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = np.clip(odds, 0, 3)
    vectors[seen == 0] = 0
    filters = rng.normal(0, 0.1, (len(PLACES), DIMENSIONS, FILTERS)).astype(np.float32)
    filters[:, 0] += np.array([1 / width for width, _ in PLACES], np.float32)[:, None]
    shape = (len(WIDTHS), FILTERS)
    model = ConvolutionModel(vectors, filters, np.full(shape, -0.5, np.float32), np.full(shape, 0.3, np.float32), -2.0)
    weights = total / 2 / classes
    mean, square = 0.0, 0.0  # of past gradients, by which steps are scaled (Adam)
    for epoch in range(epochs):
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def gradient(buckets: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cells, values = shared.value.gradient(buckets, first, labels, weights)
            return cells, np.rint(values * UNIT).astype(np.int64)

        cells, values = summed(rows, gradient)
        shared.unpersist()
        values, few = values / UNIT, np.searchsorted(cells, DENSE)
        dense = np.zeros(DENSE)
        dense[cells[:few]] = values[:few]
        # A table is the product of embeddings and a filter, so its gradient gives those of both.
        place, rest = np.divmod(cells[few:] - DENSE, BUCKETS * FILTERS)
        (bucket, unit), change = np.divmod(rest, FILTERS), values[few:, None]
        by_filter, by_word = np.zeros((len(PLACES), FILTERS, DIMENSIONS)), np.zeros((BUCKETS, DIMENSIONS))
        np.add.at(by_filter, (place, unit), model.vectors[bucket] * change)
        np.add.at(by_word, bucket, model.filters[place, :, unit] * change)

        dense = np.concatenate([dense, by_filter.transpose(0, 2, 1).ravel()]) / total
        mean, square = 0.8 * mean + 0.2 * dense, 0.9 * square + 0.1 * dense**2
        left = 1 - epoch / epochs
        step = STEP * left * mean / (1 - 0.8 ** (epoch + 1)) / (np.sqrt(square / (1 - 0.9 ** (epoch + 1))) + 1e-6)
        model = ConvolutionModel(
            (model.vectors - WORD_STEP * left * by_word / (seen + 10)[:, None]).astype(np.float32),
            (model.filters - step[DENSE:].reshape(filters.shape)).astype(np.float32),
            (model.floors - step[1 + UNITS : DENSE].reshape(shape)).astype(np.float32),
            (model.output - step[1 : 1 + UNITS].reshape(shape)).astype(np.float32),
            float(model.bias - step[0]),
        )
    return model


def calibrate(rows: DataFrame, model: ConvolutionModel) -> dict[str, float]:
    """For each language, the threshold that best balances both kinds of error over all labelled documents."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, buckets, first, labels in _runs(batch):
                passed = np.searchsorted(STEPS, shared.value.chances(buckets, first), side="right")
                part = batch.slice(at, len(labels))
                yield pa.record_batch([part.column("lang"), part.column("label"), pa.array(passed)], ["lang", "label", "passed"])

    counts = rows.mapInArrow(place, "lang string, label int, passed long")
    counts = counts.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), "label", "passed").count().collect()
    by_language: dict[str, np.ndarray] = {}
    for row in counts:
        by_language.setdefault(row["lang"], np.zeros((2, len(STEPS) + 1)))[row["label"], row["passed"]] = row["count"]
    found = {}
    for name, (clean, toxic) in sorted(by_language.items()):
        if not clean.any() or not toxic.any():
            continue
        # A document that passes the first i thresholds is below all later ones.
        cost = np.cumsum(toxic)[:-1] / toxic.sum() + 1 - np.cumsum(clean)[:-1] / clean.sum()
        best = STEPS[cost <= cost.min() + 1e-9]
        found[name] = float(best[np.abs(best - THRESHOLD).argmin()])
    return found


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """All documents with ``held_out``, ``score`` (chance of toxicity),
    ``predicted`` (score of 0.5 or more) and ``flagged`` (score above the
    threshold of the document's language, or 0.5 where none was calibrated);
    input columns of those names are replaced.

    The score depends on the text alone. The model and thresholds are fitted on
    all labelled documents outside the held-out fold; without labels of both classes
    every document scores 0. Null and empty texts score like a text without words.
    """
    known = training_words(docs, labels, label)
    model, limits = fit_convolutions(known), {}
    if model is None:
        none = np.zeros((len(WIDTHS), FILTERS), np.float32)
        filters = np.zeros((len(PLACES), DIMENSIONS, FILTERS), np.float32)
        model = ConvolutionModel(np.zeros((BUCKETS, DIMENSIONS), np.float32), filters, none, none, -30.0)
    else:
        limits = calibrate(known, model)
    scored = score_texts(docs.drop("held_out", "predicted", "flagged"), model)
    limit = F.lit(THRESHOLD)
    for name, value in limits.items():
        if "lang" in docs.columns:
            limit = F.when(F.coalesce("lang", F.lit("")) == name, value).otherwise(limit)
    return scored.withColumns(
        {"held_out": held_out(), "predicted": (F.col("score") >= THRESHOLD).cast("int"), "flagged": F.col("score") >= limit}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fold, the chance that it is toxic, and the verdicts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted", "flagged")
