"""Token encoding, lexical search and conversation tries against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripplewatch.llm import bpe, conversation_trie, lexical_search

# Made-up texts with everything that splits oddly: contractions, special tokens,
# combining marks, control characters, new scripts, words too long for a rank array.
ODD_TEXTS = [
    None, "", " \n\t ", "'", "'s", "it's' 'sam x're'll don't ''s", "<|endoftext|><|startoftext|>a<|endoftext|>",
    "ΑΣ ΣΑΣ İstanbul é ﷺ ß ẞ ǅ", "a" * 300 + "!" * 200, "日本語テキスト" * 60, "xᲉ՘ Ɤ", "1234 ½ ² x\x1cy z",
    "👩‍👩‍👧 ok", "ab" * 5000, "क्षि", "We've 'vE'RE", "the same text", "the same text",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_encoding_equals_the_library(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, token_ids string")
    coder = bpe.BytePairEncoder(tokenizer)
    encoded = bpe.encode_documents(rows, tokenizer).withColumn("back", coder.decode("token_ids")).collect()
    assert len(encoded) == len(ODD_TEXTS)
    for row in encoded:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == want, row.text
        assert row.back == library.decode(want, skip_special_tokens=False)


def test_byte_level_tokens_decode_to_the_same_text(spark):
    coder = bpe.BytePairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS if t and "<|" not in t], "text string")
    back = rows.select("text", coder.decode(coder.encode("text")).alias("back"))
    assert back.where("text != back").count() == 0


def test_long_texts_are_cut_between_words(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_CHARS", 50)
    text = "Don't cut the words of a long text, however short the slices are. " * 40
    tokens, first = bpe.BytePairEncoder(tokenizer).encode_texts([text, None, text])
    want = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert tokens.tolist() == want * 2 and first.tolist() == [0, len(want), len(want), 2 * len(want)]


def plain_search(docs, items, k):
    terms_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id] |= set(terms_of(text))
    out = []
    for item_id, terms in queries.items():
        scored = []
        for doc_id, count in counts:
            m = 50 + 50 * count.total() * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                for t in terms if count[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, r + 1, d, -s) for r, (s, _, d) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("block_bytes,cells", [(1 << 18, 1 << 21), (200, 64)])
def test_search_equals_scoring_every_pair(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    draw = random.Random(5)
    words = ["Amp", "volt", "ohm", "Çoil", "wire", "x9", "heat", "fan", "rig", "log"]
    text = lambda n: " ".join(draw.choices(words, range(1, 11), k=n)) + "."
    docs = [(i, text(draw.randint(0, 30))) for i in range(300)]
    docs += [(1000 + i, "one coil, copied many times") for i in range(200)] + [(None, "coil"), (None, None), (7, "heat fan"), (7, "heat fan")]
    items = [(i, text(draw.randint(1, 8))) for i in range(40)] + [(3, "coil"), (3, "coil"), (50, ""), (51, None), (52, "coil copied"), (None, "fan")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, score string").repartition(7)
    found = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain_search(docs, items, 20)))


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.limit(0), items).count() == 0


def plain_trie(conversations):
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(members) - 1) * (len(path[-1][1]) if path else 0)
    ends = lambda path: ",".join(str(c) for c in sorted(nodes[path]) if len(conversations[c]) == len(path))
    return [
        (min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children[path], leaves[path],
         saved[path], hashlib.sha256(ends(path).encode()).hexdigest())
        for path, members in nodes.items()
    ]


@pytest.mark.parametrize("band,shard_turns", [(16, 1 << 18), (2, 40)])
def test_trie_equals_a_plain_one(spark, monkeypatch, band, shard_turns):
    # Made-up dialogues of few distinct turns; a third of them are equal, one is very long.
    monkeypatch.setattr(conversation_trie, "BAND", band)
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(3)
    turns = [("user", "hi"), ("assistant", "é hello"), ("user", ""), ("", "bye"), ("user", "why?")]
    conversations = {i * 7: draw.choices(turns, (9, 5, 1, 1, 1), k=draw.randint(0, 7)) for i in range(300)}
    conversations |= {5000 + i: turns[:3] for i in range(150)} | {9999: turns * 12, -4: []}
    rows = [
        (conv, n or None, role or None, text or None, 1) for conv, said in conversations.items() for n, (role, text) in enumerate(said)
    ]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows + [(None, 1, "user", "nobody", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = [tuple(r) for r in conversation_trie.prefix_trie(frame, ids).collect()]
    assert sorted(found, key=repr) == sorted(plain_trie(conversations), key=repr)


def test_trie_of_nothing(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(rows).count() == 0


def test_owner_of_a_node_that_crosses_shards():
    rows = lambda *paths: [{"conv_id": 0, "prints": [x for turn in path for x in (turn, turn)]} for path in paths]
    edges = conversation_trie.Edges.of(rows([1], [1, 1], [2], [2, 3, 5]), rows([1, 1], [1, 2], [2, 3, 4], [3]))
    assert edges.within.tolist() == [1, 1, 1, 0] and edges.across.tolist() == [2, 0, 2]
    assert [edges.owners(shard).tolist() for shard in range(4)] == [[], [0, 0, 0], [0], [0, 2, 2]]


def test_digests_cover_the_packed_ids(spark):
    row = spark.range(1).select(bpe.packed_ids(F.array(F.lit(1), F.lit(49407))).alias("ids")).first()
    assert bytes(row.ids) == b"\x01\0\0\0\xff\xc0\0\0"
