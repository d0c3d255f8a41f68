"""Repeated identifiers and very long texts against plain versions; all rows are made up."""

import json
import random
import time
from collections import Counter, defaultdict

import numpy as np

from llm_rows import docs
from tillpoint.llm import language_bayes, license_rules, tool_calls

EVENT = "conv_id long, turn long, kind string, call_id string, name string, arguments string, after string, content string"


def linked_plainly(events):
    """(conversation, identifier, turn, status, step, result) of every call and stray result, one by one."""
    by_id = defaultdict(lambda: {"call": [], "result": []})
    for conv, turn, kind, call, _, _, after, content in sorted(set(events), key=lambda e: e[1]):
        by_id[conv, call][kind].append((turn, after, content))
    rows = []
    for (conv, call), both in by_id.items():
        for n in range(max(len(both["call"]), len(both["result"]))):
            result = both["result"][n] if n < len(both["result"]) else None
            if n >= len(both["call"]):
                rows.append((conv, call, result[0], "orphan", None, result[2]))
                continue
            step, seen, (turn, after, _) = 0, set(), both["call"][n]
            at = turn
            while after and by_id.get((conv, after), {"call": []})["call"]:
                named = by_id[conv, after]["call"]
                at, after, _ = max((c for c in named if c[0] < at), default=named[0])
                step += 1
                if at in seen:
                    step = None
                    break
                seen.add(at)
            rows.append((conv, call, turn, "linked" if result else "unanswered", step, result and result[2]))
    return sorted(rows, key=str)


def test_repeated_identifiers_link_in_their_order(spark):
    chance, events = random.Random(5), []
    for conv in range(60):
        for turn in range(chance.randint(1, 14)):
            name = chance.choice("abcd")
            events.append((conv, turn, "call", name, "find", "{}", chance.choice([None, *"abcde"]), None) if chance.random() < 0.6
                          else (conv, turn, "result", name, None, None, None, f"r{turn}"))
    rows = tool_calls.link_tool_calls(spark.createDataFrame(events + events[:40], EVENT), {"find": {}}).collect()
    found = [(r.conv_id, r.call_id, r.turn, r.status, r.step, json.loads(r.record).get("result")) for r in rows]
    assert sorted(found, key=str) == linked_plainly(events)


def test_events_without_identifier_stay_and_an_empty_table_is_fine(spark):
    events = [(None, 1, "call", "a", "find", "[", None, None), (1, 2, "call", None, "find", "{}", "a", None),
              (1, 2, "call", None, "find", "{}", "a", None), (1, 3, "result", None, None, None, None, "x" * 100_000), (1, 4, None, "a", None, None, None, None)]
    frame = spark.createDataFrame(events, EVENT)
    found = Counter((r.conv_id, r.turn, r.status, r.step, r.fault) for r in tool_calls.link_tool_calls(frame, {"find": {}}).collect())
    assert found == {(None, 1, "unidentified", None, "arguments: not JSON"): 1, (1, 2, "unidentified", None, None): 2, (1, 3, "unidentified", None, None): 1}
    assert tool_calls.link_tool_calls(frame.limit(0), {}).collect() == []


def test_standing_detections_against_all_pairs():
    pattern = license_rules.rules()[0].pattern
    for seed in range(200):
        chance = random.Random(seed)
        found = []
        for i in range(chance.randint(0, 25)):
            begin = chance.randint(0, 12)
            found.append((begin, begin + chance.randint(1, 8), license_rules.Rule(f"l{i}", "k", chance.randint(1, 4), 0.9, pattern)))
        rank = lambda f: (-f[2].priority, f[0] - f[1], f[2].label)
        inside = lambda f, g: g[0] <= f[0] and f[1] <= g[1] and rank(g) < rank(f)
        assert set(license_rules.standing(found)) == {f for f in found if not any(inside(f, g) for g in found)}


def test_a_text_of_very_many_license_names_takes_seconds(spark):
    text = "the apache license, version 2.0; see mozilla public license 1.1 and\n" * 20_000
    start = time.monotonic()
    found = {r.doc_id: r for r in license_rules.scan_licenses(docs(spark, [(1, text), (2, None), (2, ""), (3, "cc by")])).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].base_labels) == (20_000, 1, "apache")
    assert "mpl-1.1" in found[1].labels.split(",") and (found[2].n_words, found[2].labels, found[3].labels) == (0, "", "cc-by")
    assert license_rules.scan_licenses(docs(spark, [(1, "x")]).limit(0)).collect() == []
    assert time.monotonic() - start < 60


def test_language_scores_of_a_batch_equal_those_of_single_grams(monkeypatch):
    chance = np.random.default_rng(3)
    weights = chance.random((language_bayes.BUCKETS, 5)) + 0.1
    model = language_bayes.LanguageModel(list("abcde"), np.log(weights / weights.sum(axis=0)).astype(np.float32), np.log(np.full(5, 0.2)))
    texts = ["kala moku", None, "", "12 !", "é漢字 x", "kala moku", "lorem ipsum dolor " * 50_000, "z"]
    encoded = [t and t.encode() for t in texts]
    for cells in (1, 200, 1 << 21):
        monkeypatch.setattr(language_bayes, "CELLS", cells)
        langs, scores = model.predict(encoded)
        for text, lang, score in zip(texts, langs, scores):
            if not any(map(str.isalpha, text or "")):
                assert (lang, score) == ("und", 0.0)
                continue
            counts = language_bayes.gram_counts(text)
            total = model.log_prior + sum(model.log_probability[b].astype(float) * counts[b] for b in np.flatnonzero(counts))
            assert lang == "abcde"[int(total.argmax())] and np.isclose(score, 1 / np.exp(total - total.max()).sum())
