"""Labelled documents to fit a text classifier on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 6_000  # labelled documents a classifier is fitted on
MAX_TEXT_BYTES = 50_000  # longer documents are scored whole but not fitted on
FOLDS = 5


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every labelled document outside the held-out fold, whole and once, as
    ``text``, ``lang`` and ``label``. Of several texts with one id the smallest is taken."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(doc_id) & F.col(doc_id).isNotNull())
    known = known.groupBy(doc_id).agg(F.max(label).cast("int").alias("label"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col(doc_id), F.struct(F.col(text).alias("text"), lang.alias("lang")).alias("doc"))
    chosen = texts.join(known, doc_id).groupBy(doc_id).agg(F.min("doc").alias("doc"), F.first("label").alias("label"))
    return chosen.select("doc.text", "doc.lang", "label")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS, doc_id: str = "doc_id", text: str = "text"
) -> pa.Table:
    """Up to ``max_rows`` labelled documents outside the held-out fold, half of
    each class if there are as many, as ``text``, ``lang`` and ``label``.

    The rows with the smallest hash of the id are taken, so reruns agree. At
    most ``max_rows`` texts of ``MAX_TEXT_BYTES`` reach the driver."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(doc_id) & F.col(doc_id).isNotNull())
    known = known.groupBy(doc_id).agg(F.max(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64(doc_id), doc_id).limit(max_rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.where(F.octet_length(text) <= MAX_TEXT_BYTES)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = texts.select(F.col(doc_id), F.col(text).alias("text"), lang.alias("lang"))
    rows = texts.join(F.broadcast(chosen), doc_id).dropDuplicates([doc_id]).toArrow()
    return rows.sort_by(doc_id)
