"""Deduplication against plain Python versions, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from llm import plain
from ripplewatch.llm.components import components
from ripplewatch.llm.near_copies import drop_near_copies, link_near_copies
from ripplewatch.llm.substring_dedup import remove_repeated_passages
from ripplewatch.llm.suffix_dedup import remove_repeated_bytes

ODD = [(900, None), (901, ""), (902, " \n"), (903, "a"), (904, "A"), (905, "é " * 400)]


@pytest.fixture(scope="module")
def copies():
    """Copies of a few texts with up to three words changed."""
    rng = random.Random(1)
    base = [[rng.choice("a b c d e f gg hh".split()) for _ in range(n)] for n in (3, 10, 30, 80, 80, 160, 160)]
    rows = []
    for doc in range(250):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice("abcxyz")
        rows.append((doc, " ".join(text)))
    return rows + ODD


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


@pytest.mark.parametrize("ngram, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(spark, copies, ngram, percent):
    found = link_near_copies(frame(spark, copies), ngram, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_components(copies, ngram, percent)


def test_one_document_of_each_group_stays(spark, copies):
    docs = frame(spark, copies + copies[:20] + [(None, "q r s t u"), (None, None)]).withColumn("n_shingles", F.lit("own"))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    expected = {c for n, c in plain.near_components(copies, 5, 80).values() if n} | {900, 901, 902}
    assert ids == sorted(expected)
    assert kept.where("doc_id is null").count() == 2


def test_repeated_passages_equal_plain_version(spark, copies):
    found = remove_repeated_passages(frame(spark, copies), min_words=6, joined=True).collect()
    expected = plain.repeated_passages(copies, 6)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in found} == expected
    assert all(sum(f.length for f in r.factors) == r.n_removed for r in found)


def test_text_around_removed_passages_is_unchanged(spark):
    rows = [(1, "one two three four"), (2, "own\n\none two  three four\nown end"), (None, "one two three four")]
    found = {r.doc_id: r.text for r in remove_repeated_passages(frame(spark, rows), min_words=4).collect()}
    assert found == {1: "one two three four", 2: "own\n\nown end", None: ""}


def test_repeated_bytes_equal_plain_version(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab") for _ in range(rng.choice([0, 5, 40, 300]))) + rng.choice(["", "a" * 90, "é" * 30]) for _ in range(50)]
    texts += [None, "", "ab" * 60]
    found = remove_repeated_bytes(frame(spark, list(enumerate(texts))), length=20).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == plain.repeated_bytes(texts, 20)


def test_no_documents(spark):
    none = frame(spark, [])
    assert link_near_copies(none).count() == drop_near_copies(none).count() == 0
    assert remove_repeated_passages(none).count() == remove_repeated_bytes(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (100, 100)], "a long, b long")
    found = {r.node: r.root for r in components(edges).collect()}
    assert found == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}
