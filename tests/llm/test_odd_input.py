"""Input that once cost a page, a job or a lot of time; all texts are made up."""

import json
import time

from llm_rows import docs
from tillpoint.llm import page_text, suffix_decontamination, tool_calls, url_rules

MAIN = "The ferry leaves at nine and comes back before dark, if the wind allows it."


def model(spark):
    page = "<body><nav><a href=x>Home</a></nav><article><p>{}</p></article><div class='ad'>Buy now.</div></body>"
    texts = [f"{MAIN} Part {i}." for i in range(30)]
    return page_text.train(spark.createDataFrame([(page.format(t), t) for t in texts], "html string, text string"))


def test_many_class_names_and_unclosed_elements_keep_the_page(spark):
    trained = model(spark)
    names = " ".join("".join(chr(97 + (i * k) % 26) for k in (3, 5, 7, 11)) for i in range(400))
    pages = [f"<article><p class='{names}'>{MAIN}</p></article>",
             f"<body><div><svg><g></div><article><p>{MAIN}</p></article></body>",
             f"<body><div><noscript><div>hidden</div> hidden</noscript></div><article><p>{MAIN}</p></article></body>"]
    assert [trained.main_text(p.encode()) for p in pages] == [MAIN] * 3


def test_arguments_that_json_or_text_cannot_hold_are_faults_or_escaped(spark):
    odd = ['{"q":"\\ud83d"}', '{"n":1e400}', '{"q":' + "[" * 100_000 + "]" * 100_000 + "}", '{"n":' + "9" * 6000 + "}", '{"\\udc00":1}']
    rows = [(1, i, "call", f"c{i}", "search", a, None, None) for i, a in enumerate(odd)]
    events = spark.createDataFrame(rows, "conv_id long, turn int, kind string, call_id string, name string, arguments string, after string, content string")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(events, {"search": {"additionalProperties": False, "properties": {"q": {}, "n": {}}}}).collect()}
    assert [found[f"c{i}"].fault for i in range(5)] == [None, *["arguments: not JSON"] * 3, "arguments.\\udc00: unknown"]
    assert json.loads(found["c0"].record)["arguments"] == {"q": "\ud83d"}


def test_items_without_id_count_and_ties_do_not_depend_on_blocks(spark, monkeypatch):
    passages = [" ".join(f"w{i}x{k}" for k in range(13)) for i in range(6)]
    benchmark = spark.createDataFrame([(None if i == 5 else str(i), p) for i, p in enumerate(passages)], "item_id string, text string")
    texts = docs(spark, [(1, " and ".join(passages[:4])), (2, passages[5]), (3, " or ".join(reversed(passages[:4])))])
    seen = set()
    for size in (1 << 20, 150):
        monkeypatch.setattr(suffix_decontamination, "BLOCK_BYTES", size)
        found = suffix_decontamination.find_contamination(texts, benchmark).collect()
        seen.add(tuple(sorted((r.doc_id, r.n_hit, r.longest_match, r.longest_start, r.longest_item) for r in found)))
    assert seen == {((1, 52, 13, 0, "0"), (2, 13, 13, 0, ""), (3, 52, 13, 0, "3"))}


def test_a_url_with_very_many_slashes_is_judged_at_once(spark):
    pages = spark.createDataFrame([(1, "http://a.example.com/en/" + "x/" * 100_000), (2, None), (3, "http://b.net/es")], "page_id long, url string")
    start = time.monotonic()
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()}
    assert found == {1: ("example.com/en/", "block"), 2: (None, "allow"), 3: (None, "allow")}
    assert time.monotonic() - start < 30
