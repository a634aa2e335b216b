"""Reject documents of low quality, judged alone and against their host.

A document fails the base rules if it has too few words or repeats itself. The
rest are judged by what hosts repeat: lines are normalised to their lower-case
words and hashed, and each host counts the distinct documents that hold a line.
A line above the limits is boilerplate and is removed; a document with too few
words left after that is rejected.

Copies of a document hold the same lines without being boilerplate, so equal
texts count as one document. Edited copies count each: pages that differ in a few
words only are what boilerplate looks like.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplewatch.llm.blocks import (
    ANSWERS, BLOCK, apply_with_answers, concat, contains, corpus_bytes, deal_blocks, pack, repeats, stored,
)
from ripplewatch.llm.texts import Spans, Texts, byte_set, mix, salted, slices, strings, sums, texts_of
from ripplewatch.session import new_work_dir

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_DOCUMENTS = 10  # a line in fewer distinct documents of a host always stays
MIN_SHARE = 0.01  # and so does one in a smaller share of the host's documents

_CONTINUATION = byte_set((0x80, 0xBF))
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LINES = "block int, host long, line long, text long"
_PRINT = "__text_print"


def _hosts(column: pa.ChunkedArray) -> np.ndarray:
    """A fingerprint of each row's host; rows without one share a host."""
    hosts = texts_of(column)
    named = hosts.spans()(hosts.offsets[:-1], hosts.offsets[1:])
    return salted(named, 1) ^ np.asarray(column.is_null().combine_chunks()).astype(np.uint64)


def _normal_lines(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that have words: their number, document, fingerprint and word count."""
    lines, lowered = part.lines(), part.lowered()
    words = lowered.words()
    first = np.searchsorted(words.starts, np.append(lines.starts, len(part.data)))
    # Empty lines at the end of a document begin where the next document does.
    last = np.maximum(np.searchsorted(words.starts, lines.ends), first[:-1])
    full = np.flatnonzero(last > first[:-1])
    prints = Spans.of(lowered.spans()(words.starts, words.ends))(first[full], last[full])
    return full, lines.owner()[full], prints, last[full] - first[full]


def _host_lines(text: str, host: str):
    """The distinct lines of each distinct text of a block, by host."""

    def collect(table: pa.Table) -> pa.Table:
        hosts, texts = _hosts(table[host]), table[_PRINT].to_numpy().view(np.uint64)
        found = [np.stack([hosts, hosts, texts])]  # a line that every document has counts the documents of the host
        for at, _, part in slices(texts_of(table[text])):
            _, owner, prints, _ = _normal_lines(part)
            mine = hosts[at + owner]
            found.append(np.stack([mine, mix(prints ^ mine), texts[at + owner]]))
        rows = np.unique(np.concatenate(found, 1), axis=1).view(np.int64)
        block = np.full(rows.shape[1], table[BLOCK][0].as_py(), np.int32)
        return pa.table(dict(zip(("block", "host", "line", "text"), (pa.array(x) for x in (block, *rows)))))

    return collect


def _measures(part: Texts) -> dict[str, np.ndarray]:
    """Counts for each document of a slice."""
    words = part.words()
    inside = np.zeros(len(part.data) + 1, np.int8)
    inside[words.starts] += 1
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    spans = part.spans()
    lines = part.lines()
    full, owner, _, _ = _normal_lines(part)
    raw = spans(lines.starts[full], lines.ends[full])
    order = np.lexsort((raw, owner))
    raw, by = raw[order], owner[order]
    equal = by[1:][(raw[1:] == raw[:-1]) & (by[1:] == by[:-1])]
    windows = Spans.of(spans(words.starts, words.ends)).windows(REPEAT_WINDOW)
    starts = np.flatnonzero(words.fits(REPEAT_WINDOW))
    again = repeats(windows[starts] ^ mix(words.owner()[starts].astype(np.uint64) + np.uint64(1)))
    change = np.bincount(starts[again], minlength=len(words) + 1)
    change[REPEAT_WINDOW:] -= change[:-REPEAT_WINDOW].copy() if len(words) >= REPEAT_WINDOW else 0
    return {
        "n_words": words.counts(),
        "word_chars": sums(inside & ~_CONTINUATION[part.data], part.offsets),
        "n_symbols": sums(_SYMBOLS[part.data], part.offsets),
        "n_dup_lines": np.bincount(equal, minlength=len(part)),
        "n_repeat_words": sums(np.cumsum(change[:-1]) > 0, words.first),
    }


def _without_lines(part: Texts, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts less some lines and their newlines."""
    lines = part.lines()
    change = np.zeros(len(part.data) + 1, np.int32)
    ends = np.minimum(lines.ends[gone] + 1, part.offsets[lines.owner()[gone] + 1])
    np.add.at(change, lines.starts[gone], 1)
    np.add.at(change, ends, -1)
    keep = np.cumsum(change[:-1]) == 0
    place = np.concatenate([[0], np.cumsum(keep)])
    return part.data[keep], place[part.offsets]


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    doc_id: str = "doc_id",
    min_documents: int = MIN_DOCUMENTS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """All documents with boilerplate lines removed from ``text``, and their verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (all of the text as it came), ``n_lost_words``,
    ``base_failed`` and ``kept``; input columns of those names are replaced.
    A null text stays null, counts as empty and fails the base rules. Rows
    without a host share one. Repeated rows and copies count as one document of a
    host, and repeated rows get the same verdict.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")
    docs = docs.drop(*counts, "base_failed", "kept")
    total = corpus_bytes(docs, text)
    dealt = deal_blocks(docs.withColumn(_PRINT, F.xxhash64(text)), total, doc_id)
    work = new_work_dir(docs.sparkSession, "quality-rules")
    lines = stored(dealt.groupBy(BLOCK).applyInArrow(_host_lines(text, host), _LINES), f"{work}/lines")
    held = lines.select("host", "line", "text").distinct()
    held = held.groupBy("host", "line").agg(F.count("*").alias("documents"))
    held = stored(held.where((F.col("documents") >= min_documents) | (F.col("host") == F.col("line"))), f"{work}/held")
    size = held.where("host = line").select("host", F.col("documents").alias("size"))
    limits = (F.col("documents") >= min_documents) & (F.col("documents") >= min_share * F.col("size"))
    frequent = held.where("host <> line").join(size, "host").where(limits).select("line")

    def packed(table: pa.Table) -> pa.Table:
        prints = table["line"].to_numpy().view(np.uint64)
        return pa.table({"block": table["block"][:1], "prints": pa.array([pack(np.sort(prints))], pa.binary())})

    answers = lines.join(frequent, "line").select("block", "line").distinct().groupBy("block").applyInArrow(packed, ANSWERS)
    schema = T.StructType(
        [
            *docs.schema.fields,
            *(T.StructField(n, T.LongType()) for n in counts),
            *(T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept")),
        ]
    )

    def judge(table: pa.Table, known: np.ndarray) -> pa.Table:
        table = table.drop_columns([BLOCK, _PRINT])
        hosts, found, data, sizes = _hosts(table[host]), [], [], []
        for at, _, part in slices(texts_of(table[text])):
            line, owner, prints, words = _normal_lines(part)
            gone = contains(known, mix(prints ^ hosts[at + owner]))
            lost = np.bincount(owner[gone], words[gone], minlength=len(part)).astype(np.int64)
            found.append(_measures(part) | {"n_lost_words": lost})
            left, bounds = _without_lines(part, line[gone])
            data.append(left)
            sizes.append(np.diff(bounds))
        columns = {n: concat((x[n] for x in found), np.int64).astype(np.int64) for n in counts}
        failed = (columns["n_words"] < MIN_WORDS) | (
            100 * columns["n_repeat_words"] > MAX_REPEATED_PERCENT * columns["n_words"]
        )
        columns["base_failed"] = failed
        columns["kept"] = ~failed & (columns["n_words"] - columns["n_lost_words"] >= MIN_WORDS)
        left = strings(concat(data, np.uint8), np.concatenate([[0], np.cumsum(concat(sizes, np.int64))]))
        left = pa.compute.if_else(table[text].is_null().combine_chunks(), pa.scalar(None, left.type), left)
        table = table.set_column(table.column_names.index(text), text, left.cast(table.schema.field(text).type))
        for name, values in columns.items():
            table = table.append_column(name, pa.array(values))
        return table

    return apply_with_answers(dealt, answers, judge, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what the base rules count, and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")
