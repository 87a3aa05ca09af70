"""The whole corpus pipeline, and tool-call linking on made-up chats."""

from __future__ import annotations

import json

import corpus_pipeline
from barsight.llm.text import documents
from barsight.llm.tool_calls import link_tool_calls
from barsight.sources.staging import stage

SCHEMAS = {"add": {"a": "number", "b": "integer"}, "ask": {"q": "string"}}


def test_stages_narrow_the_corpus_and_keep_its_columns(spark, odd_dir):
    docs = documents(spark, odd_dir)
    columns, counts = docs.columns, [docs.count()]
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = stage(step(spark, docs, odd_dir), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert last.columns == ["doc_id", "ids"] and last.count() == counts[-1]


def _link(spark, calls, results):
    frame = spark.createDataFrame(
        calls, "conv_id int, turn int, call_id string, tool string, arguments string, "
               "waits_for string, chat string")
    answers = spark.createDataFrame(results, "conv_id int, turn int, call_id string, content string")
    return {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(frame, answers, SCHEMAS).collect()}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chats.
    call = lambda turn, name, tool, args, after=None, conv=1: (conv, turn, name, tool, args, after, "x")
    good = '{"b": 2, "a": 1.5}'
    got = _link(spark, [
        call(5, "first", "add", good), call(4, "second", "add", good, "first"),
        call(3, "third", "ask", '{"q":"é"}', "second"), call(3, "third", "ask", '{"q":"é"}', "second"),
        call(1, "wrong", "add", '{"a": 1, "b": "2"}'), call(1, "extra", "ask", '{"q":"x","z":1}'),
        call(1, "broken", "ask", "{"), call(1, "none", "ask", None), call(1, "odd tool", "fly", "{}"),
        call(2, "ring a", "ask", '{"q":""}', "ring b"), call(2, "ring b", "ask", '{"q":""}', "ring a"),
        call(2, "self", "ask", '{"q":""}', "self"), call(2, "lost", "ask", '{"q":""}', "nowhere"),
        call(None, None, "ask", None), call(1, "first", "ask", '{"q":"other chat"}', None, 2),
    ] + [call(k, f"chain {k}", "ask", '{"q":"c"}', f"chain {k - 1}", 3) for k in range(40)],
        [(1, 9, "first", "late"), (1, 6, "first", "early"), (1, 7, "second", None), (1, 8, "third", "3"),
         (1, 2, "unasked", "!"), (None, 2, "first", "!")])
    status = {name: r["status"] for (conv, name), r in got.items() if conv == 1}
    assert status == {
        "first": "ok", "second": "ok", "third": "ok", "wrong": "bad_arguments",
        "extra": "bad_arguments", "broken": "bad_arguments", "none": "bad_arguments",
        "odd tool": "bad_arguments", "ring a": "circular", "ring b": "circular",
        "self": "circular", "lost": "no_result", "unasked": "no_call"}
    assert [got[1, n]["depth"] for n in ("first", "second", "third", "ring a")] == [0, 1, 2, None]
    assert [got[3, f"chain {k}"]["depth"] for k in range(40)] == list(range(40))
    line = got[1, "first"]["line"]
    assert json.loads(line)["result"] == "early"
    assert line.startswith('{"arguments":{"a":1.5,"b":2},"id":"first","name":"add"')
    assert got[2, "first"]["status"] == "no_result"


def test_no_tool_calls_at_all(spark):
    assert _link(spark, [], []) == {}
