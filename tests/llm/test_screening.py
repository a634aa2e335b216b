"""Quality rules, licences, leaks and classifiers on texts made up for the tests."""

import random
import re
import zlib
from collections import Counter

from llm import plain
from ripplewatch.llm import blocks
from ripplewatch.llm.decontamination import drop_contaminated, find_benchmark_items
from ripplewatch.llm.licenses import PHRASES, scan_licenses
from ripplewatch.llm.quality_classifier import score_quality
from ripplewatch.llm.quality_rules import apply_quality_rules
from ripplewatch.llm.samples import labelled_texts
from ripplewatch.llm.toxicity import BUCKETS, _held, score_toxicity, summed, training_words


def test_quality_counts_equal_plain_version(spark):
    rng = random.Random(2)
    pieces = ["a", "bb", " ", "\n", "é", "#", "\n\n", "\r", "a b c d e f"]
    rows = [("".join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 5, 50]))), rng.choice([None, "x", "y"])) for _ in range(200)]
    rows = [(i, text, text, host) for i, (text, host) in enumerate(rows)] + [(None, None, None, None), (3, "\n\n", "\n\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, original string, source string")
    found = apply_quality_rules(docs).collect()
    counted = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found]
    assert counted == [plain.quality_counts(r.original) for r in found] and len(found) == len(rows)
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_boilerplate_goes_but_copies_stay(spark):
    rng = random.Random(5)
    own = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    rows = [(i, f"Sign up now\n{own()}\n{own()}", "host") for i in range(40)]
    rows += [(100 + i, "Sign up now\nsign up  NOW", "host") for i in range(3)]
    copied = "\n".join(own() for _ in range(3))
    rows += [(200 + i, copied, "host") for i in range(40)]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].kept and "Sign up" not in found[i].text for i in range(40))
    assert not any(found[100 + i].kept for i in range(3))
    assert all(found[200 + i].kept and found[200 + i].text == copied for i in range(40))


def test_boilerplate_equals_a_plain_count_of_documents(spark):
    """Invented pages of one host: some repeat twelve lines, some are little else than boilerplate, one comes in edited copies."""
    rng = random.Random(7)
    own = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = [own(2) for _ in range(12)]
    texts = ["\n".join([*shared, own(12), own(12)]) for _ in range(60)]
    notice = [own(20) for _ in range(6)]
    texts += ["\n".join([*notice, own(6)]) for _ in range(60)]
    edited = [own(30).split() for _ in range(4)]
    for i in range(40):
        changed = [list(line) for line in edited]
        changed[i % 4][i % 30] = f"edit{i}"
        texts.append("\n".join(map(" ".join, changed)))
    texts += texts[:5] * 3
    rows = [(doc, text, "host") for doc, text in enumerate(texts)]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()

    holders = Counter(line for text in set(texts) for line in set(text.split("\n")))
    for r in found:
        lines = texts[r.doc_id].split("\n")
        stay = [line for line in lines if holders[line] < 10]
        lost = sum(len(line.split()) for line in lines) - sum(len(line.split()) for line in stay)
        assert r.n_lost_words == lost and r.kept == (r.n_words - lost >= 10) and r.text.split() == " ".join(stay).split()
    kept = {r.doc_id for r in found if r.kept}
    assert kept == set(range(len(texts))) - set(range(60, 120))


def test_copies_in_many_blocks_count_once(spark, monkeypatch):
    """Invented pages with one footer; a page is copied into most blocks of the corpus."""
    monkeypatch.setattr(blocks.deal_blocks, "__defaults__", ("doc_id", 500))
    rng = random.Random(8)
    own = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    pages = [f"Sign up now\n{own()}\n{own()}" for _ in range(20)]
    texts = pages + [pages[0]] * 200
    rows = [(doc, text, "host") for doc, text in enumerate(rng.sample(texts, len(texts)))]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 220 and all(r.kept and r.n_lost_words == 3 for r in found)


def test_licences(spark):
    rows = [
        (1, "Permission is hereby granted, free of charge, to ANY person obtaining this copy of this software and associated documentation files"),
        (2, "All rights reserved. CC-BY; all rights  reserved"),
        (3, "the license of the work is not a license"),
        (4, None),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].labels == "mit" and found[1].base_labels == "" and 0.7 <= found[1].score <= 1
    assert (found[2].labels, found[2].n_base, found[2].first_word, found[2].last_word) == ("cc-by,reserved", 3, 0, 5)
    assert [(found[i].labels, found[i].score, found[i].first_word) for i in (3, 4)] == [("", 0.0, None)] * 2
    assert set(PHRASES.values()) == {"cc-by", "gpl", "reserved"}


def test_licences_by_name(spark):
    wanted = {
        "Released under the Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Mozilla Public License 2.0": "mpl-2.0",
        "Licensed under the BSD 3-Clause License": "bsd",
        "SPDX-License-Identifier: ISC": "isc",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        "Dedicated to the public under CC0 1.0 Universal": "cc0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "the public domain of a license, and apache helicopters": "",
    }
    found = scan_licenses(spark.createDataFrame([(x,) for x in wanted], "text string")).collect()
    assert {r.text: r.labels for r in found} == wanted


def test_leaks_equal_exact_containment(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(rng.choice([5, 15, 60, 300])) for _ in range(60)]
    docs = []
    for item in items:
        held = list(item)
        for at in range(0, len(held), 70):
            held[at] = rng.choice([held[at], "changed"])
        docs.append(text(rng.choice([0, 40, 3000])) + held + text(rng.choice([0, 500])))
    docs += [text(400) for _ in range(40)]
    shingles = lambda own: set(plain.runs(own, 5))
    expected = {
        (d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
        if len(shingles(doc) & shingles(item)) >= 0.8 * len(shingles(item))
    }
    rows = spark.createDataFrame([(d, " ".join(x).upper()) for d, x in enumerate(docs)] + [(500, None), (None, "")], "doc_id long, text string")
    tests = spark.createDataFrame([(i, ", ".join(x)) for i, x in enumerate(items)] + [(99, "too short"), (98, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(rows, tests).collect()} == expected
    assert drop_contaminated(rows, tests).count() == rows.count() - len({d for d, _ in expected})
    assert find_benchmark_items(rows, tests.limit(0)).count() == 0


def test_classifiers_on_held_out_rows(spark):
    """Invented words: quality shows in repeated words, toxicity in one bad word."""
    rng = random.Random(6)
    rows, labels = [], []
    for doc in range(900):
        good, toxic = rng.random() < 0.5, rng.random() < 0.4
        own = [f"w{rng.randrange(200)}" for _ in range(rng.randrange(20, 120))]
        own = own if good else [w for w in own[:30] for _ in range(4)]
        if toxic:
            own[rng.randrange(len(own))] = rng.choice(["badword", "worseword"])
        rows.append((doc, " ".join(own), "en"))
        labels.append((doc, int(good), int(toxic)))
    docs = spark.createDataFrame(rows + [(2000, None, None), (2001, "", "en")], "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {doc: (good, toxic) for doc, good, toxic in labels}
    for found, place in ((score_quality(docs, known).collect(), 0), (score_toxicity(docs, known).collect(), 1)):
        held = [r for r in found if r.held_out and r.doc_id in truth]
        right = sum(r.predicted == truth[r.doc_id][place] for r in held)
        assert len(found) == 902 and len(held) > 100 and right >= 0.93 * len(held)
        assert all(0 <= r.score <= 1 for r in found)


def test_toxicity_is_learnt_from_every_labelled_document(spark):
    """Neither their number nor the length of a text keeps one out. The words are made up for the test."""
    rng = random.Random(7)
    filler = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    kinds = [(12, 12_000, "longbad"), (4_000, 5, "common"), (4_000, 5, None)]
    rows = [(n, bad) for times, n, bad in kinds for _ in range(times)]
    docs = spark.createDataFrame([(i, f"{filler(n)} {bad or 'fine'}") for i, (n, bad) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad is not None)) for i, (_, bad) in enumerate(rows)], "doc_id long, toxic int")
    known = labelled_texts(docs, labels, "toxic")
    learnt = [i for i in range(len(rows)) if zlib.crc32(str(i).encode()) % 5]
    assert known.count() == len(learnt) > 6_000
    cells, counts = summed(training_words(docs, labels, "toxic"), _held)
    assert counts[cells >= 2 * BUCKETS].sum() == len(learnt)
    long = [i for i in learnt if rows[i][1] == "longbad"]
    assert known.where("text like '%longbad'").count() == len(long) > 0


def test_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert all(r.score < 0.01 for r in score_toxicity(docs, none).collect())
    assert re.match("score", score_quality(docs, none).columns[2])
