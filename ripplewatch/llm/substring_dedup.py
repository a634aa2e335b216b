"""Remove passages that an earlier document already holds.

Relative Lempel-Ziv parsing: a document is written as copies of text that the
reference holds and of words that are its own. The reference is every document
with a smaller id, indexed in blocks by the fingerprints of all its windows of
``min_words`` words. The greedy parse of a document starts a factor at the
first window that some block knows and extends it while the next window is
known too. A window that straddles the end of one factor and the start of the
next is looked up like any other, so no repeat is lost where the parse breaks.
Factors are at least ``min_words`` long, and their words are the duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplewatch.llm.blocks import (
    BLOCK, LAST_ID, apply_with_answers, concat, contains, corpus_bytes, deal_blocks, held_elsewhere,
)
from ripplewatch.llm.texts import Texts, Words, covered, slices, strings, texts_of

MIN_WORDS = 13


def _windows(table: pa.Table, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and document row of every window of a block."""
    prints, owners = [], []
    for at, _, part in slices(texts_of(table[text])):
        words = part.words()
        fits = words.fits(width)
        hashes = _word_spans(part, words).windows(width)
        prints.append(hashes[fits])
        owners.append(words.owner()[: len(fits)][fits] + at)
    return concat(prints), concat(owners, np.int64)


def _word_spans(part: Texts, words: Words):
    return type(part.spans()).of(part.spans()(words.starts, words.ends))


def _kept_bytes(part: Texts, words: Words, keep: np.ndarray, joined: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes left of each document, and where each document begins among them.

    Joined: kept words with one space between them. Otherwise the text as it
    was, less each removed word and the spaces up to the next word."""
    size = len(part.data)
    if joined:
        change = np.zeros(size + 1, np.int8)
        change[words.starts[keep]] += 1
        change[words.ends[keep]] -= 1
        mask = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        kept = np.flatnonzero(keep)
        owner = words.owner()[kept]
        gap = words.ends[kept[:-1][owner[:-1] == owner[1:]]] if len(kept) else kept
        data = part.data.copy()
        data[gap] = 0x20
        mask[gap] = True
    else:
        owner = words.owner()
        until = np.append(words.starts[1:], size)
        last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.empty(0, bool)
        until[last] = part.offsets[owner[last] + 1]
        change = np.zeros(size + 1, np.int8)
        np.add.at(change, words.starts[~keep], 1)
        np.add.at(change, until[~keep], -1)
        mask = np.cumsum(change[:-1], dtype=np.int8) == 0
        data = part.data
    place = np.zeros(size + 1, np.int64)
    np.cumsum(mask, out=place[1:])
    return data[mask], place[part.offsets]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text", doc_id: str = "doc_id", joined: bool = False
) -> DataFrame:
    """All documents, with the words of ``min_words`` or more in a row that a
    document with a smaller id also holds taken out of ``text``.

    Windows are judged on the input, not on what other removals leave. The
    result has the input's columns and ``n_words``, ``n_removed`` and
    ``factors`` (first word and length of each removed run); input columns of
    those names are replaced. Words are runs of bytes other than ASCII space.
    A null text stays null, has no words and repeats nothing. Rows with equal
    ids never count as earlier than each other, and rows without an id stand
    after all others. With ``joined`` the kept words are joined by one space.
    """
    own = ("n_words", "n_removed", "factors")
    docs = docs.drop(*own)
    total = corpus_bytes(docs, text)
    dealt = deal_blocks(docs, total, doc_id)
    earlier = held_elsewhere(dealt, lambda t: _windows(t, text, min_words)[0], total, earlier_only=True)
    schema = T.StructType(
        [
            *docs.schema.fields,
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("factors", T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("length", T.IntegerType())]))),
        ]
    )

    def parse(table: pa.Table, known: np.ndarray) -> pa.Table:
        table = table.drop_columns([BLOCK])
        if not len(table):
            return pa.table({n: pa.array([], t) for n, t in zip(table.column_names, table.schema.types)} | {n: [] for n in own})
        ids = table[doc_id].to_pandas().astype("Int64").fillna(LAST_ID).to_numpy(np.int64)
        prints, owners = _windows(table, text, min_words)
        repeated = contains(known, prints)
        # Within the block: the smallest id that holds each window.
        order = np.lexsort((ids[owners], prints))
        value, place = prints[order], ids[owners[order]]
        opens = np.append(True, value[1:] != value[:-1]) if len(value) else np.empty(0, bool)
        smallest = place[opens][np.cumsum(opens) - 1] if len(value) else place
        repeated[order[place > smallest]] = True

        data, sizes, n_words, n_removed, factors, at_window = [], [], [], [], [], 0
        for at, to, part in slices(texts_of(table[text])):
            words = part.words()
            starts = np.flatnonzero(words.fits(min_words))
            hit = starts[repeated[at_window : at_window + len(starts)]]
            at_window += len(starts)
            gone = covered(hit, min_words, len(words))
            left, bounds = _kept_bytes(part, words, ~gone, joined)
            data.append(left)
            sizes.append(np.diff(bounds))
            n_words.append(words.counts())
            removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
            n_removed.append(np.diff(removed))
            factors += _factors(words, gone)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        left = strings(np.concatenate(data), offsets)
        missing = pa.compute.is_null(table[text]).combine_chunks()
        left = pa.compute.if_else(missing, pa.scalar(None, left.type), left)
        table = table.set_column(table.column_names.index(text), text, left.cast(table.schema.field(text).type))
        kind = pa.list_(pa.struct([("first", pa.int32()), ("length", pa.int32())]))
        return (
            table.append_column("n_words", pa.array(np.concatenate(n_words).astype(np.int64)))
            .append_column("n_removed", pa.array(np.concatenate(n_removed).astype(np.int64)))
            .append_column("factors", pa.array(factors, kind))
        )

    return apply_with_answers(dealt, earlier, parse, schema)


def _factors(words: Words, gone: np.ndarray) -> list[list[dict]]:
    """The removed runs of each document, by word number."""
    owner = words.owner()
    found: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
    if gone.any():
        edge = np.ones(len(gone), bool)
        edge[1:] = (gone[1:] != gone[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(edge)
        lengths = np.diff(np.append(starts, len(gone)))
        for start, length in zip(starts[gone[starts]], lengths[gone[starts]]):
            doc = owner[start]
            found[doc].append({"first": int(start - words.first[doc]), "length": int(length)})
    return found


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed because an earlier document holds
    the same 13 in a row, and the digest of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    parsed = remove_repeated_passages(docs, joined=True)
    kept = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return parsed.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"), "factors")
