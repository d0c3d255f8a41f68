"""Corpus operators against brute force, exact round trips and odd rows; all texts are made up."""

import os
import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from llm_rows import ODD, docs, prose
from tillpoint.llm import (
    best_fit_shards,
    compression_quality,
    genetic_packing,
    language_bayes,
    license_rules,
    minmax_dedup,
    page_text,
    suffix_decontamination,
    tool_calls,
    url_rules,
)
from tillpoint.llm.components import connected_components
from tillpoint.llm.word_tokens import WordTokens

TOKENIZER = f"{os.environ.get('TOKENIZER_DIR')}/word_bpe_49k.json"


def test_repeated_windows_and_lines():
    words = b"a b c d a b c e".split()
    assert compression_quality.repeated_window_words(words) == 6
    assert compression_quality.repeated_window_words([b"a"] * 5) == 5
    assert compression_quality.repeated_window_words([b"a"] * 3) == 0
    for seed in range(20):
        words = random.Random(seed).choices([b"x", b"y", b"z"], k=25)
        times = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(23) if times[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert compression_quality.repeated_window_words(words) == len(hit)
    assert compression_quality.text_counts(b"a#b\n\na#b\na#b")[:4] == (3, 9, 3, 2)


def test_compression_rejects_repetition_and_noise_and_keeps_prose(spark):
    chance = random.Random(1)
    noise = "".join(chr(chance.randint(0x4E00, 0x9000)) + " " * (i % 9 == 0) for i in range(3000))
    rows = [(1, " ".join(prose(1, 400))), (2, "spam spam and " * 300), (3, noise), *ODD]
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    found = compression_quality.compression_verdicts(docs(spark, rows), labels).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.kept for r in found if r.doc_id in (1, 2, 3)}
    assert [r.kept for r in found if r.doc_id == 1 and r.n_words] == [True] and not kept[2]
    kept = compression_quality.keep_good(docs(spark, rows), labels)
    assert kept.columns == docs(spark, rows).columns


def test_compression_limits_do_not_depend_on_the_number_of_good_texts(spark):
    sizes = [20, 60, 150, 400, 900, 2500]
    good = [(i, " ".join(prose(i, sizes[i % 6]))) for i in range(600)]
    # made-up texts in which every fifth, or every second, stretch of prose comes again
    again = [(1000 + i, " ".join(prose(i, n) + prose(i, n)[:n * share // 100]))
             for i, (n, share) in enumerate([(400, 25), (900, 25), (2500, 25), (6000, 25), (400, 100), (6000, 100)])]
    fresh = [(2000 + i, " ".join(prose(5000 + i, n))) for i, n in enumerate([20, 150, 900, 2500, 6000])]
    for n_good in (60, 600):
        labels = spark.createDataFrame([(i, 1) for i in range(n_good)], "doc_id long, quality int")
        kept = compression_quality.keep_good(docs(spark, good[:n_good] + again + fresh), labels, min_words=1)
        assert {r.doc_id for r in kept.where("doc_id >= 1000").collect()} == {i for i, _ in fresh}


def test_languages_are_told_apart_on_held_out_texts(spark):
    # two made-up languages with their own letters
    rows = [(i, " ".join(random.Random(i).choices(("kala", "moku", "telo") if i % 2 else ("strz", "grub", "wicz"), k=12)),
             "aa" if i % 2 else "bb") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_bayes.identify_languages(frame).join(frame, "doc_id").where("held_out").collect()
    assert found and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = language_bayes.identify_languages(docs(spark, ODD + [(9, "123 !!")])).collect()
    assert len(odd) == len(ODD) + 1 and [r.lang_pred for r in odd if r.doc_id == 9] == ["und"]
    assert language_bayes.identify_languages(frame.limit(0)).collect() == []


def test_url_rules_against_plain_matching(spark):
    urls = ["http://a.Example.com/en/x?q", "https://www.example.com/en/", "http://x.net/es/1", "http://x.net/es", None,
            "no scheme", "http://com", "http://com/", "http://notexample.com/en/", "ftp://a.net/fr/#x", "http://x.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls + urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()}
    expected = [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "allow"),
                (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow"), ("com/", "allow"),
                ("net/fr/", "block"), (None, "allow")]
    assert [found[i] for i in range(len(urls) * 2)] == expected * 2


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_against_all_pairs(spark, size, percent):
    rows, chance = [], random.Random(4)
    for group in range(12):
        base = prose(group, 120)
        for _ in range(8):
            copy = list(base)
            for _ in range(chance.randint(0, 6)):
                copy[chance.randrange(120)] = "new" + str(chance.random())
            rows.append((len(rows) + 10, " ".join(copy)))
    rows += [(500, rows[0][1].upper()), (501, rows[0][1]), *ODD]
    sets = [set(minmax_dedup.shingle_set(t and t.encode(), size).tolist()) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    smallest = {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            smallest[r] = min(smallest.get(r, doc_id), doc_id)
    expected = sorted(((d, len(s), smallest.get(r, d)) for (d, _), s, r in zip(rows, sets, root)), key=str)
    found = minmax_dedup.near_duplicates(docs(spark, rows), size, percent)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == expected
    kept = minmax_dedup.keep_one_per_group(docs(spark, rows + rows[:3]), size, percent)
    assert kept.count() == len({r for r, s in zip(root, sets) if s}) + len({row for row, s in zip(rows, sets) if not s})


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_contamination_against_plain_search(spark, monkeypatch):
    items = [(1, " ".join(prose(50, 30))), (2, "short item here"), (3, None), (4, " !? "), (5, " ".join(prose(51, 13)))]
    rows = [(10, " ".join(prose(60, 40) + prose(50, 30)[5:25] + prose(61, 9))), (11, "a Short; item, here b " * 2),
            (12, " ".join(prose(51, 13)[:12])), (13, " ".join(prose(62, 300))), *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    expected = []
    for doc_id, text in rows:
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            sought = words(passage)
            for at in range(max(len(sought) - 13, 0) + 1 if sought else 0):
                part = sought[at:at + 13]
                for i in range(len(own) - len(part) + 1):
                    if own[i:i + len(part)] == part:
                        hit |= set(range(i, i + len(part)))
                        names.add(str(item))
        expected.append((doc_id, len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own)))
    for block in (suffix_decontamination.BLOCK_BYTES, 150):  # one pass, and several
        monkeypatch.setattr(suffix_decontamination, "BLOCK_BYTES", block)
        found = suffix_decontamination.find_contamination(docs(spark, rows), benchmark).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found), key=str) == sorted(expected, key=str)
        assert {r.doc_id: (r.longest_match, r.longest_start) for r in found}[10] == (20, 40)


def test_a_large_benchmark_is_searched_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(suffix_decontamination, "BLOCK_BYTES", 300)
    benchmark = spark.createDataFrame([(i, " ".join(prose(i, 20))) for i in range(12)], "item_id long, text string")
    rows = [(i, " ".join(prose(100 + i, 30) + prose(i, 20) + prose(11 - i, 20))) for i in range(12)] * 2
    found = suffix_decontamination.find_contamination(docs(spark, rows), benchmark)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"measured\(text#\d+\)#\d+", plan))) == 1  # the other blocks are done with
    assert sorted((r.doc_id, r.n_hit, len(r["items"])) for r in found.collect()) == sorted((i, 40, 2) for i, _ in rows)


def test_license_rules():
    scan = license_rules.scan
    assert len(license_rules.rules()) > 200
    assert scan(b"Licensed under the Apache License, Version 2.0.")[1:6] == (1, 3, 3, "apache", "apache,apache-2")
    assert scan(b"SPDX-License-Identifier: GPL-3.0-only")[4:] == ("", "gpl-3", 1.0)
    assert scan(b"cc by cc by-sa 4.0")[1:6] == (2, 0, 2, "cc-by", "cc-by,cc-by-sa-4")
    assert scan(None) == scan(b"") == (0, 0, None, None, "", "", 0.0)


def test_licenses_are_known_by_identifier_and_by_text():
    labels = lambda text: license_rules.scan(text.encode())[5]
    marked = {"MIT": "mit", "ISC": "isc", "MPL-2.0": "mpl-2", "EPL-2.0": "epl-2", "Zlib": "zlib", "BSL-1.0": "boost-1",
              "(MIT OR Apache-2.0)": "apache-2,mit", "GPL-2.0-or-later WITH Classpath-exception-2.0": "gpl-2"}
    for name, label in marked.items():
        assert labels(f"// SPDX-License-Identifier: {name}\nimport python 2.0") == label
    for name in license_rules.LICENSE_IDS:
        assert license_rules.scan(f"SPDX-License-Identifier: {name}".encode())[6] == 1.0, name
    assert labels("MPL-2.0") == "mpl-2" and labels("er kam mit python 2.0 und ruby") == ""
    clauses = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution."""
    assert labels(clauses + " THIS SOFTWARE IS PROVIDED BY") == "bsd-2-clause"
    assert labels(clauses + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products""") == "bsd-3-clause"
    assert labels("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal""") == "mit"
    assert labels("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""") == "isc"
    assert labels("Altered source versions must be plainly marked as such, and must not be misrepresented as being "
                  "the original software.") == "zlib"


def test_best_fit_bins_against_a_plain_search():
    for seed in range(200):
        chance = random.Random(seed)
        capacity = chance.randint(60, 100)
        sizes, rooms = [chance.randint(1, 60) for _ in range(chance.randint(0, 40))], []
        for size in sorted(sizes, reverse=True):
            fitting = [r for r in rooms if r >= size]
            room = min(fitting) if fitting else capacity
            if fitting:
                rooms.remove(room)
            rooms.append(room - size)
        assert best_fit_shards.best_fit_decreasing(sizes, capacity)[1] == len(rooms)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(i, " ".join(prose(i % 400, 20 + i % 60))) for i in range(900)] + ODD[:-1]
    found = best_fit_shards.shard_by_size(docs(spark, rows)).collect()
    sizes, slots, places = Counter(), {}, {}
    for r in found:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
    assert len(found) == len(rows) and set(sizes) == set(range(8)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for key, p in places.items() if key[1] > 1)
    assert best_fit_shards.shard_by_size(docs(spark, [])).count() == 0


def test_large_groups_of_copies_leave_no_shard_empty(spark):
    def loads(sizes):
        found = Counter()
        for size, at in zip(sizes, best_fit_shards.pack_into(sizes, 8)):
            found[at] += size
        return sorted(found.values())

    assert loads([4000, 2000] + [1] * 6000) == [1000] * 6 + [2000, 4000]
    assert loads([800] * 9) == [800] * 7 + [1600]
    assert loads([5, 5, 5]) == [5, 5, 5]
    rows = [(i, " ".join(prose(i, 40))) for i in range(1600)] + [(2000 + i, " ".join(prose(1, 40))) for i in range(800)]
    sizes = Counter()
    for r in best_fit_shards.shard_by_size(docs(spark, rows)).collect():
        sizes[r.shard] += r["size"]
    *others, largest = sorted(sizes.values())
    assert len(others) == 7 and others[-1] < 1.02 * others[0] and largest > 3 * others[0]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_packing_round_trip(spark):
    tokens = WordTokens(TOKENIZER)
    rows = [(i, " ".join(prose(i, 1 + 40 * i))) for i in range(60)] + [
        (70, "Don't STOP'LL ΣΑΣ İstanbul é <|endoftext|>z x\x1d\x1e ½²³ 12 漢字 🎉!! \x00"), *ODD]
    for _, text in rows[-12:]:
        ids = tokens.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tokens.ids((text or "").encode()) == struct.pack(f"<{len(ids)}I", *ids)
    found = genetic_packing.pack(docs(spark, rows), TOKENIZER).collect()
    lengths = Counter(r.doc_id for r in found for _ in range(r.length))
    for doc_id in range(60):
        ids = tokens.tokenizer.encode(rows[doc_id][1], add_special_tokens=False).ids
        assert lengths[doc_id] == len(ids) + 1 + (0 if doc_id not in {d for d, _ in ODD} else lengths[doc_id] - len(ids) - 1)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= 1 + -(-sum(r.length for r in found) // 4096)


def test_evolution_keeps_every_piece_and_can_save_a_sequence(spark):
    saved = 0
    for seed in range(60):
        chance = random.Random(seed)
        pairs = [(chance.randint(20, 45), chance.randint(20, 35)) for _ in range(8)]
        lengths = [n for a, b in pairs for n in (a, b, 100 - a - b)]
        start = genetic_packing.Sequences(lengths, 100).best_fit(range(len(lengths))).members
        best = genetic_packing.evolve(lengths, [start], 100, seed)[0]
        assert sorted(i for members in best for i in members) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in members) <= 100 for members in best) and len(best) <= len(start)
        saved += len(best) < len(start)
    assert saved
    blocks = spark.createDataFrame([(0, lengths, start)], "block long, lengths array<int>, solution array<array<int>>")
    assert len(genetic_packing.improve_blocks(blocks, 100).first().evolved) <= len(start)


def test_page_text_learns_from_labelled_pages(spark):
    def page(text, other):
        return f"<body><nav><a href=x>{other}</a></nav><article><p>{text}</article><div class='ad'>{other} {other}.</div></body>"

    texts = [(" ".join(prose(i, 30)), " ".join(prose(1000 + i, 6))) for i in range(40)]
    model = page_text.train(spark.createDataFrame([(page(*t), t[0]) for t in texts[:30]], "html string, text string"))
    pages = [(i, "u", page(*t)) for i, t in enumerate(texts[30:])] + [
        (10, "u", None), (11, None, ""), (12, "u", "<article><p>Fish &amp;\n chips<script>x</script> &eacute;<br>now")]
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), model)
    found = {r.page_id: r.text for r in found.collect()}
    assert [found[i] for i in range(10)] == [t for t, _ in texts[30:]]
    assert found[10] == found[11] == "" and found[12] == "Fish & chips é now"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up calls: c waits for b, b for a; d and e wait for each other
    schema = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}}
    call = lambda i, turn, args, after=None, name="find": (1, turn, "call", i, name, args, after, None)
    events = [call("c", 1, '{"q":"x","n":1}', "b"), call("b", 2, '{"n":1}', "a"), call("a", 3, '{"n":2, "q":"é"}'),
              call("a", 9, '{"q":"later"}'), call("d", 4, "{", "e"), call("e", 5, '{"q":1}', "d"), call("f", 6, None, "zz", "no"),
              (1, 7, "result", "a", None, None, None, "ok"), (1, 8, "result", "z", None, None, None, "stray"),
              (2, 8, "result", "c", None, None, None, "other"), (None, 1, "call", "a", None, None, None, None)]
    frame = spark.createDataFrame(events, "conv_id long, turn long, kind string, call_id string, name string, "
                                          "arguments string, after string, content string")
    rows = tool_calls.link_tool_calls(frame.union(frame.where("turn = 3")), schema).collect()
    assert sorted((r.turn, r.status, r.step) for r in rows if r.turn == 9 or r.conv_id is None) == [(1, "unidentified", None), (9, "unanswered", 0)]
    found = {(r.conv_id, r.call_id): r for r in rows if r.turn != 9 and r.conv_id}
    assert len(found) == len(rows) - 2
    assert {k: (r.status, r.step) for k, r in found.items()} == {
        (1, "a"): ("linked", 0), (1, "b"): ("unanswered", 1), (1, "c"): ("unanswered", 2), (1, "d"): ("unanswered", None),
        (1, "e"): ("unanswered", None), (1, "f"): ("unanswered", 0), (1, "z"): ("orphan", None), (2, "c"): ("orphan", None)}
    assert found[1, "a"].record == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"ok"}'
    assert [found[1, i].fault for i in "abdef"] == [
        None, "arguments.q: missing", "arguments: not JSON", "arguments.q: not of type string", "name: unknown tool"]
