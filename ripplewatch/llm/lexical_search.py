"""Rank all documents for many queries at once, sharing what the queries share.

Queries of one language or topic have many terms in common, so scoring each
query alone adds up the same numbers again and again. Here the queries are
planned together:

1. Terms that the same queries hold form one term set.
2. The two sets that most queries hold together become a new set, again and
   again, until no two sets share a second query. The sets form a graph in which
   each is the sum of two earlier ones.

A document adds the weight of its terms to the first sets once, every other set
is the sum of two, and a query is the sum of the few sets left in it. All sums
are of 64-bit integers, so the order of adding changes nothing.

Queries are planned in blocks of ``BLOCK_BYTES`` of text. A block reads the texts
once and keeps, for each document, the counts of the terms its queries hold.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplewatch.llm.blocks import stored
from ripplewatch.llm.texts import LETTERS_DIGITS, Texts, slices, texts_of
from ripplewatch.session import new_work_dir

BLOCK_BYTES = 1 << 18  # text of the queries planned together
CELLS = 1 << 21  # accumulators held at once: term sets times documents
SPREAD = 256  # parts in which the best of all tasks are first compared

POSTINGS = "doc_id {id}, n_terms long, terms array<int>, counts array<int>"


def term_prints(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the lower-cased terms of all texts, and where each text's begin."""
    texts = texts.lowered()
    words = texts.words(LETTERS_DIGITS)
    return texts.spans()(words.starts, words.ends), words.first


@dataclass
class SharingPlan:
    """How the queries of a block are summed up from shared term sets."""

    terms: np.ndarray  # sorted fingerprints of all terms
    set_of_term: np.ndarray
    n_sets: int
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # sets, and the two that each is the sum of
    sets: np.ndarray  # those left in each query, one query after the other
    first: np.ndarray

    @classmethod
    def of(cls, queries: list[np.ndarray]) -> SharingPlan:
        """Plan for queries given as arrays of distinct term fingerprints, none of them empty."""
        terms = np.unique(np.concatenate(queries))
        holders = defaultdict(list)
        for number, query in enumerate(queries):
            for term in np.searchsorted(terms, query).tolist():
                holders[term].append(number)
        number_of = {}
        set_of_term = np.array([number_of.setdefault(tuple(holders[t]), len(number_of)) for t in range(len(terms))])
        queries_of = [set(q) for q in number_of]
        sets_of = [set() for _ in queries]
        for number, holding in enumerate(queries_of):
            for query in holding:
                sets_of[query].add(number)

        depth = [0] * len(queries_of)
        sums = defaultdict(list)
        together = Counter((a, b) for held in sets_of for a in held for b in held if a < b)
        heap = [(-n, a, b) for (a, b), n in together.items() if n > 1]
        heapq.heapify(heap)
        while heap:
            n, a, b = heapq.heappop(heap)
            both = queries_of[a] & queries_of[b]
            if len(both) < 2:
                continue
            if len(both) < -n:  # earlier sums took some of its queries
                heapq.heappush(heap, (-len(both), a, b))
                continue
            new = len(queries_of)
            depth.append(max(depth[a], depth[b]) + 1)
            sums[depth[new]].append((new, a, b))
            queries_of.append(both)
            for part in (a, b):
                queries_of[part] = queries_of[part] - both
            beside = Counter()
            for query in both:
                sets_of[query] -= {a, b}
                beside.update(sets_of[query])
                sets_of[query].add(new)
            for other, n in beside.items():
                if n > 1:
                    heapq.heappush(heap, (-n, other, new))

        steps = [tuple(np.array(sums[level]).T) for level in sorted(sums)]
        first = np.cumsum([0, *map(len, sets_of)])
        return cls(terms, set_of_term, len(queries_of), steps, np.array([s for q in sets_of for s in sorted(q)]), first)

    def scores(self, term: np.ndarray, doc: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores of ``n_docs`` documents (columns) for each query (rows), from
        the weight of each term in each document."""
        sums = np.zeros((self.n_sets, n_docs), np.int64)
        np.add.at(sums, (self.set_of_term[term], doc), weight)
        for new, a, b in self.steps:
            sums[new] = sums[a] + sums[b]
        return np.add.reduceat(sums[self.sets], self.first[:-1], axis=0)


def _postings(docs: DataFrame, plan: SharingPlan, doc_id: str, text: str) -> DataFrame:
    """Per document, its number of terms and how often it has each term of the plan."""
    terms = plan.terms

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, part in slices(texts_of(batch.column(1))):
                prints, first = term_prints(part)
                at = np.minimum(np.searchsorted(terms, prints), len(terms) - 1)
                found = np.flatnonzero(terms[at] == prints)
                owner = np.searchsorted(first, found, side="right") - 1
                cells, counts = np.unique(owner * len(terms) + at[found], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(part) + 1) * len(terms)), pa.int32())
                columns = [
                    batch.column(0).slice(low, high - low),
                    pa.array(np.diff(first), pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(cells % len(terms), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    schema = POSTINGS.format(id=docs.schema[doc_id].dataType.simpleString())
    return docs.select(doc_id, text).mapInArrow(counted, schema)


def _best(postings: DataFrame, plan: SharingPlan, ids: pa.Array, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query."""
    width = max(1, CELLS // plan.n_sets)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, doc = np.empty(0, np.int64), np.empty(0, np.int64), pa.nulls(0, id_type)
        least = np.ones(len(ids), np.int64)  # a document below it is not among the best
        for batch in batches:
            for low in range(0, len(batch), width):
                part = batch.slice(low, width)
                length = part.column(1).to_numpy()
                term, count = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(part)), np.diff(part.column(2).offsets.to_numpy()))
                damped = 50 + 50 * length * n_docs // max(n_terms, 1)
                weight = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * damped[owner]))
                found = plan.scores(term, owner, weight, len(part))
                rows, columns = np.nonzero(found >= least[:, None])
                query, score = np.append(query, rows), np.append(score, found[rows, columns])
                doc = pa.concat_arrays([doc, part.column(0).take(pa.array(columns))])
                table = pa.table({"query": query, "score": score, "doc": doc})
                order = pc.sort_indices(
                    table, sort_keys=[("query", "ascending"), ("score", "descending"), ("doc", "ascending")]
                ).to_numpy()
                query = query[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                kept = order[place < k]
                last = place == k - 1
                least[query[last]] = score[order[last]]
                query, score, doc = query[place < k], score[kept], doc.take(pa.array(kept))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), doc, pa.array(score)], ["item_id", "doc_id", "score"])

    id_type = pa.int64()
    return postings.mapInArrow(ranked, "item_id long, doc_id long, score long")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``; equal scores by ascending ``doc_id``, null last.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, without
    regard to the case of A-Z. A rare term weighs more, and a long document less
    (the weights of Okapi BM25 in integers). Documents that share no term with an
    item are not ranked. Ids are integers. Rows of one item id form one item, so
    repeated rows change nothing; an item without terms has no rows. Repeated
    documents each have a rank. Other columns are not read."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "lexical_search")
    items = items.groupBy(F.col(item_id).cast("long").alias("item_id")).agg(F.array_join(F.collect_set(text), "\n").alias("text"))
    items = stored(items, f"{work}/items")
    n_blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    docs = docs.withColumn(doc_id, F.col(doc_id).cast("long"))
    found = []
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toArrow()
        prints, first = term_prints(texts_of(part["text"]))
        queries = [np.unique(prints[a:b]) for a, b in zip(first[:-1], first[1:])]
        ids = part["item_id"].combine_chunks().filter(pa.array([len(q) > 0 for q in queries], pa.bool_()))
        if not len(ids):
            continue
        plan = SharingPlan.of([q for q in queries if len(q)])
        postings = stored(_postings(docs, plan, doc_id, text), f"{work}/postings/{block}")
        n_docs, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = np.zeros(len(plan.terms), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()])
        found.append(_best(postings, plan, ids, weights, n_docs, n_terms, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = reduce(DataFrame.unionByName, found)
    # Every task has its own best; they are compared in parts first, so that no part grows with the number of tasks.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    best = best.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(SPREAD)))
    for keys in (["item_id", "part"], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to look through for leaked or related text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
