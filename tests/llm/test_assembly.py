"""Mixing and tool calls on rows made up for the tests."""

import json
import random

from llm import plain
from ripplewatch.llm.mixing import cycled_curriculum, mix_sources, plan_mix
from ripplewatch.llm.tool_calls import link_tool_calls


def test_targets_and_training_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, "a", "b", "B", "ü", "big", "big", "big"]), "x " * rng.choice([0, 1, 5, 60])) for i in range(600)]
    docs = spark.createDataFrame(rows + [(9, "a", None), (None, "a", "x")], "doc_id long, source string, text string")
    sizes = {s: sum(t) for s, t in plain.group((s, t.count("x")) for _, s, t in rows).items()}
    sizes["a"] += 1
    names = sorted(s for s in sizes if s is not None) + [None]
    wanted = plain.source_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    found = plan_mix(docs, cycled_curriculum(docs)).collect()
    for source in names:
        mine = [r for r in found if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert all(abs(r.target - wanted[source]) < 1e-6 for r in mine)
        assert abs(sum(r.taken for r in mine) - wanted[source]) <= 30.5
    assert all(r.taken == len(r.positions) * r.size <= 2 * r.size for r in found)
    order = [r.position for r in mix_sources(docs, cycled_curriculum(docs)).collect()]
    assert order == sorted(order) and len(order) == sum(len(r.positions) for r in found)
    assert 0 < order[0] and order[-1] <= 1
    assert plan_mix(docs.limit(0), cycled_curriculum(docs)).count() == 0


def test_other_columns_stay(spark):
    names = ["doc_id", "source", "text", "weight", "pieces", "size", "Taken", "position", "level"]
    rows = [(i, "ab"[i % 2], "x y", i + 1, i + 2, i + 3, i + 4, i + 5, i + 6) for i in range(20)]
    docs = spark.createDataFrame(rows * 2, names)  # repeated rows count as documents of their own
    planned = plan_mix(docs, cycled_curriculum(docs))
    assert planned.columns == ["doc_id", "source", "text", "weight", "pieces", "position", "level", "size", "source_size", "target", "taken", "positions"]
    assert all((r.weight, r.pieces, r.size, r.level) == (r.doc_id + 1, r.doc_id + 2, 2, r.doc_id + 6) for r in planned.collect())
    mixed = mix_sources(docs, cycled_curriculum(docs))
    assert mixed.columns == [n for n in names if n != "position"] + ["position"]
    found = mixed.collect()
    assert len(found) == sum(len(r.positions) for r in planned.collect()) > 40
    assert all((r.weight, r["size"], r.Taken) == (r.doc_id + 1, r.doc_id + 3, r.doc_id + 4) and 0 < r.position <= 1 for r in found)


def test_weights_change_over_time(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "x " * 10) for i in range(4000)], "doc_id long, source string, text string")
    knots = [("a", [(0.0, 1.0), (1.0, 0.0)]), ("b", [(0.0, 0.0), (1.0, 1.0)])]
    curriculum = spark.createDataFrame(knots, "source string, knots array<struct<at:double,weight:double>>")
    found = mix_sources(docs, curriculum, share=1.0).collect()
    # The integral of a weight falling from 1 to 0 has spent 3/4 halfway.
    early = [r.source for r in found if r.position < 0.5]
    assert abs(early.count("a") - 1500) <= 2 and abs(early.count("b") - 500) <= 2


def test_tool_calls(spark):
    call = "id:string,name:string,arguments:string,after:string"
    rows = [
        (1, 0, None, [("a", "find", '{"n": 3, "q":"x", "b":{"z":1,"a":[1, 2]}}', "b")], None),
        (1, 1, None, [("b", "find", '{"q":5}', None), ("c", "find", '{"n":1,"q":""}', "gone")], None),
        (1, 2, "late", None, "a"), (1, 2, "late", None, "a"), (1, 3, "nobody asked", None, "zz"),
        (2, 0, None, [("p", "nope", "[1]", "q"), ("q", "find", "oops", "p"), (None, "find", "{}", None)], None),
        (None, None, None, None, None),
    ]
    rows += [(3, i, None, [(f"k{i}", "find", '{"n":1,"q":"x"}', f"k{i - 1}")], None) for i in range(40)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn int, text string, tool_calls array<struct<{call}>>, tool_call_id string")
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", True)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(messages, tools).collect()}
    assert {k: (r.status, r.depth, r.problems) for k, r in found.items() if k[0] != 3} == {
        (1, "a"): ("linked", 1, ["unknown b"]),
        (1, "b"): ("unanswered", 0, ["missing n", "type of q"]),
        (1, "c"): ("unanswered", 0, []),
        (1, "zz"): ("orphan", None, []),
        (2, "p"): ("circular", None, ["unknown tool"]),
        (2, "q"): ("circular", None, ["arguments are not an object"]),
    }
    assert [found[3, f"k{i}"].depth for i in range(40)] == list(range(40))
    line = found[1, "a"].line
    assert line == json.dumps(json.loads(line), sort_keys=True, separators=(",", ":"))
    assert json.loads(line)["call"]["arguments"]["b"] == {"a": [1, 2], "z": 1}
