"""Operators on small made-up texts, against brute force, exact round trips and held-out rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from callpulse.llm import (bpe, cleaning, components, decontaminate, language, licenses, lines, near_copies, pages,
                           repeats, surrogates)

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper larch maple nutmeg oak pine rowan spruce".split()


def made_text(seed, size):
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) + str(chooser.randint(0, 9)) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages and odd rows; all made up."""
    base = [made_text(k, 120) for k in range(12)]
    found = [*base, base[0], base[0], base[1].upper(), base[2].replace(base[2].split()[60], "changed", 1),
             base[3] + "\n" + base[4], "ab" * 500, "x " * 400, "", None, " \n ", "word", "Grüße, 世界 😀 " * 40]
    return list(enumerate(found))


def frame(spark, rows):
    """Documents with extra columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows],
                                 "doc_id long, text string, key string, version int, line string")


def test_components_match_a_search(spark, monkeypatch):
    chooser = random.Random(4)
    links = [(chooser.randrange(400), chooser.randrange(400)) for _ in range(180)] + [(k, k + 1) for k in range(500, 530)]
    label = {node: node for link in links for node in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    expected = {node: root for node, root in label.items() if node != root}
    table = spark.createDataFrame(links + [(None, 3)], "a long, b long")
    for limit in (components.TASK_LINKS, 1):
        monkeypatch.setattr(components, "TASK_LINKS", limit)
        assert {r.node: r.root for r in components.connected_components(table).collect()} == expected


def test_near_copies_match_all_pairs(spark, texts):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, one in sets.items():
            for j, other in sets.items():
                if one and 100 * len(one & other) >= 85 * len(one | other):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_copies.near_copies(frame(spark, texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_suffix_array_orders_suffixes():
    chooser = random.Random(1)
    for _ in range(300):
        data = "".join(chooser.choice("abc") for _ in range(chooser.randint(0, 50))).encode() * chooser.randint(1, 3)
        found = repeats.suffix_array(np.frombuffer(data, np.uint8))
        assert found.tolist() == sorted(range(len(data)), key=lambda k: data[k:])


def test_cut_repeats_matches_all_strings(spark, texts):
    length = 40
    data = {i: (text or "").encode() for i, text in texts}
    counts = {}
    for text in data.values():
        for k in range(len(text) - length + 1):
            counts[text[k : k + length]] = counts.get(text[k : k + length], 0) + 1
    expected = {}
    for i, text in data.items():
        cut = {p for k in range(len(text) - length + 1) if counts[text[k : k + length]] > 1 for p in range(k, k + length)}
        kept = bytes(b for p, b in enumerate(text) if p not in cut)
        expected[i] = (len(text), len(cut), sum(p - 1 not in cut for p in cut), hashlib.sha256(kept).hexdigest())
    found = repeats.cut_repeats(frame(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_tokens_equal_those_of_tiktoken(spark, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = frame(spark, texts + [(90, "a  b   c\n \n d\t e "), (91, "it's 12.5%!!  x")])
    encoded = bpe.encode_documents(docs, ranks)
    original = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {
        i: reference.encode_ordinary(t) for i, t in original.items()}
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, ranks).collect()} == original
    for row in bpe.round_trip(docs, ranks).collect():
        assert row.decoded_sha256 == hashlib.sha256(original[row.doc_id].encode()).hexdigest()


def test_leaks_are_found_when_sentences_move(spark):
    items = [made_text(100 + k, 30) for k in range(4)]
    moved = " ".join(items[1].split()[15:] + ["between"] + items[1].split()[:15])
    docs = frame(spark, [(0, made_text(1, 50) + " " + items[0].upper() + "!"), (1, moved), (2, " ".join(items[2].split()[:15])),
                         (3, made_text(2, 80)), (4, None), (5, "")])
    table = spark.createDataFrame([*enumerate(items), (9, None), (10, "two words")], "item_id long, text string")
    found = decontaminate.leaked_items(docs, table).collect()
    assert {(r.doc_id, r.item_id, r.covered_words, r.tiles) for r in found} == {(0, 0, 30, 1), (1, 1, 30, 2)}


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up items; the longer Chinese one has other punctuation and order in the document.
    items = [(0, "Paris is big"), (1, "今天天气很好，我们一起去公园散步吧。"), (2, "ภาษาไทยไม่เว้นวรรค"), (3, "水"), (4, "...")]
    docs = frame(spark, [(0, "They say: paris is big."), (1, "他说：我们一起去公园散步吧！今天天气很好"), (2, "(ภาษาไทยไม่เว้นวรรค)"), (3, "冰水"),
                         (4, "Paris was big, is it?"), (5, "我们今天不去公园"), (6, "..."), (7, "Paris is")])
    found = decontaminate.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_leaks_match_tiling_by_definition(spark):
    def tiling(doc, item, least):
        """Marks the longest common run of unmarked words again and again, trying every pair of places."""
        doc, item, covered = list(doc), list(item), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(doc)):
                for j in range(len(item)):
                    n = 0
                    while i + n < len(doc) and j + n < len(item) and doc[i + n] is not None and doc[i + n] == item[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < least:
                return covered
            doc[i : i + n], item[j : j + n] = [None] * n, [False] * n
            covered += n

    rng = random.Random(8)
    items = [[rng.choice("abcdefghijkl") for _ in range(rng.randint(1, 24))] for _ in range(12)]
    docs = []
    for _ in range(40):
        parts = []
        for _ in range(4):
            item = rng.choice(items)
            cut = rng.randint(0, len(item))
            parts += [item[cut:], item[:cut], [rng.choice("abcxyz")]]
        docs.append(sum(parts, []))
    found = decontaminate.leaked_items(frame(spark, [(k, " ".join(words)) for k, words in enumerate(docs)]), spark.createDataFrame(
        [(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")).collect()
    want = {(d, k, n) for d, doc in enumerate(docs) for k, item in enumerate(items)
            if 100 * (n := tiling(doc, item, min(5, len(item)))) >= 80 * len(item)}
    assert {(r.doc_id, r.item_id, r.covered_words) for r in found} == want


def test_repeated_lines_keep_the_first(spark):
    line = "The quick brown fox jumps over the lazy dog near the old river bank every morning."
    docs = frame(spark, [(1, f"{line}\nshort\nAnother line that nothing else in here resembles."),
                         (2, f"short\n{line.replace('lazy', 'idle')}\n{line.upper()}"), (3, None), (4, "")])
    found = {r.doc_id: r.repeated for r in lines.repeated_lines(docs).collect()}
    assert found == {1: [], 2: [0, 1, 2]}
    assert {r.doc_id for r in lines.drop_repeated_lines(docs).collect()} == {1}


def test_short_lines_repeat_too(spark):
    text = "Menu\n---\nOK\n\n是\nPage one of two"
    docs = frame(spark, [(1, text), (2, text), (3, "ok\n---\nOh\nmenu\nPage one of ten"), (4, "no"), (5, "---")])
    found = {r.doc_id: (r.n_lines, r.repeated) for r in lines.repeated_lines(docs).collect()}
    assert found == {1: (4, []), 2: (4, [0, 2, 4, 5]), 3: (4, [0, 3]), 4: (1, [])}
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {
        1: text, 3: "---\nOh\nPage one of ten", 4: "no"}


def test_repeated_lines_match_all_pairs(spark, monkeypatch):
    chooser = random.Random(11)
    made = []
    for _ in range(40):
        line = made_text(chooser.random(), chooser.randint(4, 20))
        for _ in range(chooser.randint(1, 8)):
            made.append(line)
            words = line.split()
            words[chooser.randrange(len(words))] = chooser.choice(WORDS)
            line = " ".join(words)
    chooser.shuffle(made)
    rows = [(k, "\n".join(made[k * 5 : k * 5 + 5])) for k in range(-(-len(made) // 5))]
    sets = [{line[k : k + 5] for k in range(len(line) - 4)} for line in made]
    label = list(range(len(made)))
    for _ in range(12):
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if 100 * len(one & other) >= 80 * len(one | other):
                    label[i] = label[j] = min(label[i], label[j])
    expected = {k: [i - k * 5 for i in range(k * 5, min(k * 5 + 5, len(made))) if label[i] != i] for k, _ in rows}
    assert sum(map(len, expected.values())) > 50
    # Repeated rows, equal ids with other texts and null ids change nothing of the others.
    rows += [rows[0], (0, None), (None, "a line of a document that has no number at all"),
             (None, "a line of a document that has no number at all.")]
    for block in (lines.GROUP_BLOCK, 2):
        monkeypatch.setattr(lines, "GROUP_BLOCK", block)
        found = lines.repeated_lines(frame(spark, rows)).collect()
        assert {r.doc_id: r.repeated for r in found if r.doc_id is not None} == expected
        assert sorted(r.n_repeated for r in found if r.doc_id is None) == [0, 1]


def test_unlike_lines_with_one_key_are_no_candidates():
    chooser = np.random.default_rng(5)
    for count in (20, 2 * lines.SHORT_RUN):
        signs = chooser.integers(-(2**63), 2**63 - 1, (2, count))
        signs[:, 7] = signs[:, 3]
        signs[:, 9] = signs[:, 3] ^ 0b1011
        leaders, nodes = lines.candidates(np.zeros(count, np.int32), np.arange(count) * 10, *signs)
        assert list(zip(leaders.tolist(), nodes.tolist())) == [(30, 30), (30, 70), (30, 90)]


def test_few_rejected_documents_shuffle_no_texts(spark):
    docs = frame(spark, [(k, f"text {k}") for k in range(5)])
    kept = corpus_pipeline._without(docs, corpus_pipeline._by_row(docs.where("doc_id > 2")))
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_article_text_without_template(spark):
    shell = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='x1'>Site-wide offer &amp; more</div>{}"
             "<footer>end</footer></body></html>")
    made = [(k, f"https://a.example/{k}", shell.format(f"<p>Story {k} &lt;b&gt;<br>goes\n on<p><b>next {k}"), 1) for k in range(12)]
    made += [(50, None, "<article><h1>A</h1><script>'</p>'</script><p>B</p><div class='comments'>C</div></article>D", 1),
             (51, "https://a.example/n", None, 1), (52, "https://a.example/e", "", 1)]
    table = spark.createDataFrame(made, "page_id long, url string, html string, version int")
    found = {r.page_id: r.text for r in pages.extract_text(table).collect()}
    assert found == {k: f"Story {k} <b> goes on\n\nnext {k}" for k in range(12)} | {50: "A\n\nB", 51: "", 52: ""}


def test_template_is_what_most_pages_of_a_host_share(spark):
    def page(k, middle):
        return f"https://{middle[0]}.example/{k}", f"<body><div>All our offers</div>{middle[1]}</body>"

    made = [page(k, ("large", f"<h2>{'Summary' if k < 12 else f'Part {k}'}</h2><p>Text {k}</p>")) for k in range(40)]
    made += [page(k, ("small", f"<p>Text {k}</p>")) for k in range(4)]
    story = "<div><article><div><p>One story in many places</p></div><div>Read on</div></article></div>"
    made += [page(k, ("again", f"<p>Place {k}</p>{story}")) for k in range(12)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(made)], "page_id long, url string, html string")
    found = [r.text for r in pages.extract_text(table).orderBy("page_id").collect()]
    assert found[:40] == [f"{'Summary' if k < 12 else f'Part {k}'}\n\nText {k}" for k in range(40)]
    assert found[40:44] == [f"Text {k}" for k in range(4)]
    assert found[44:] == ["One story in many places"] * 12


def test_labels_drop_asides_only():
    for name in ("content no-sidebar", "page has-banner", "layout--with-comments", "search-page"):
        assert pages.main_text(pages.parse(f"<div class='{name}'><p>Text</p></div>")) == "Text"
    for name in ("x sidebar", "cookie-banner", "sidebar-left", "related_posts", "ad-slot-3"):
        assert pages.main_text(pages.parse(f"<div class='{name}'><p>Aside</p></div><p>Text</p>")) == "Text"
    assert pages.main_text(pages.parse("<form><div class='menu'><main><p>Text</p></main></div></form>")) == "Text"
    assert pages.main_text(pages.parse("<div class='banner'><article><p>Text</p></article></div><p>More</p>")) == "Text"


def test_frames_and_comments_of_pages():
    for frame_tag in ("<div data-title='The hidden truth'>", "<div class='layout sidebar-right'>"):
        assert pages.main_text(pages.parse(f"{frame_tag}<p>Text</p></div>")) == "Text"
    for aside in ("<article class='comment'>Aside</article>", "<ol class='commentlist'><li>Aside</ol>", "<div hidden>Aside</div>",
                  "<div id='disqus_thread'><article>Aside</article></div>", "<p style='DISPLAY : none'>Aside</p>",
                  "<div class='sidebar'>Aside</div>"):
        assert pages.main_text(pages.parse(f"<div><p>A text that is much longer than the aside</p></div>{aside}")) == "A text that is much longer than the aside"


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.train(docs.where(~language.in_test_fold()))
    held_out = docs.where(language.in_test_fold() & (docs.lang.isNotNull()))
    found = language.predict_language(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = frame(spark, [(1, None), (2, "12 !?"), (3, "")])
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, model).collect()} == {("und", 0.0)}


def test_licences_by_their_sentences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without\n"
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the\n"
           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
    docs = frame(spark, [(1, mit), (2, "Text.\nLicensed under the Apache License, Version 2.0. More."), (3, None),
                         (4, "SPDX-License-Identifier: GPL-3.0-only\nAll rights reserved."), (5, "A driving licence."), (6, "")])
    assert {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()} == {
        1: ["MIT"], 2: ["Apache-2.0"], 4: ["GPL-3.0", "Proprietary"]}


def test_short_grants_name_their_licence(spark):
    docs = frame(spark, [(1, "Released under Apache 2.0."), (2, "Distributed under MIT."),
                         (3, "This work is available under CC BY 4.0.")])
    assert {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()} == {
        1: ["Apache-2.0"], 2: ["MIT"], 3: ["CC-BY-4.0"]}


def test_every_known_sentence_is_found(spark):
    known = list(licenses.SENTENCES)
    docs = frame(spark, enumerate(sentence.replace("granted under", "Released under") for sentence in known))
    found = {r.doc_id: r.sentences for r in licenses.find_licenses(docs).collect()}
    assert found == {k: [licenses.SENTENCES[sentence]] for k, sentence in enumerate(known)}


def test_official_notices(spark):
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
    gpl2 = """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
"""
    gpl3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
    docs = frame(spark, [(1, apache), (2, gpl2), (3, gpl3), (4, "# " + apache.replace("\n", "\n# "))])
    assert {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()} == {
        1: ["Apache-2.0"], 2: ["GPL-2.0-or-later"], 3: ["GPL-3.0-or-later"], 4: ["Apache-2.0"]}


def test_notices_with_words_of_their_own(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this "
           "list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above "
           "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
           "materials provided with the distribution.\n3. Neither the name of Example Labs nor the names of its contributors "
           "may be used to endorse or promote products derived from this software without specific prior written permission.")
    lgpl = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General "
            "Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) "
            "any later version.")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
           "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")
    texts = {bsd: ["BSD-3-Clause"], lgpl: ["LGPL-2.1-or-later"], mpl: ["MPL-2.0"],
             "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
             "Licensed under either of Apache License, Version 2.0 or MIT license": ["Apache-2.0", "MIT"],
             "The book was published under MIT Press rules.": None}
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(frame(spark, list(enumerate(texts)))).collect()}
    assert [found.get(k) and sorted(found[k]) for k in range(len(texts))] == list(texts.values())


def test_quality_counts_and_verdicts(spark):
    good = "\n".join(f"{made_text(k, 12)}." for k in range(5))
    menu = " | ".join(WORDS * 3)
    again = "one two three four five six seven eight. " * 4
    found = {r.doc_id: r for r in cleaning.clean_lines(frame(
        spark, [(1, good), (2, menu), (3, again), (4, None), (5, "é# b"), (6, good + "\n" + good)])).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    assert (found[5].n_words, found[5].word_chars, found[5].n_symbols) == (2, 3, 1)
    assert (found[3].n_repeat_words, found[6].n_dup_lines) == (32, 5)


def test_surrogates_keep_form_and_identity(spark):
    # All persons, numbers and secrets here are made up for the test.
    rows = [(1, "Mr. John Smith and Mrs. Smith: +1 (632) 555-4827, j.s@mail.test"), (2, "J.S@mail.test or +1 632-555-4827"),
            (3, "Nothing personal in version 2.0."), (4, None), (5, ""), (6, "password=hunter2hunter2 10.20.30.40")]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame(spark, rows), "key").collect()}
    assert [found[k] for k in (3, 4, 5)] == ["Nothing personal in version 2.0.", None, ""]
    name, phone, mail = re.fullmatch(r"Mr\. \w+ (\w+) and Mrs\. \1: \+1 (\(\d{3}\) \d{3}-\d{4}), (\S+)", found[1]).groups()
    assert name != "Smith" and found[2] == f"{mail} or +1 {phone.replace('(', '').replace(')', '').replace(' ', '-')}"
    assert not re.search("Smith|555-4827|mail.test|hunter2|10.20.30.40", " ".join(filter(None, found.values())))
    many = [(k, f"+1 {k // 100:02}-{k % 100:02}-00") for k in range(3000)]
    replaced = [r.text for r in surrogates.replace_personal_data(frame(spark, many), "key").collect()]
    assert len(set(replaced)) == 3000


def test_first_names_stay_distinct(spark):
    # All persons are made up for the test.
    names = [a + b + c for a in ("Ka", "Lo", "Mi", "Ter") for b in "bdr" for c in ("an", "el", "o")] + ["Adam", "Paul"]
    rows = [(k, f"Mr {name} Smith") for k, name in enumerate(names)] + [(90, "Herr Adam Jones"), (91, "Mrs Adam Smith")]
    found = {r.doc_id: r.text.split() for r in surrogates.replace_personal_data(frame(spark, rows), "key").collect()}
    firsts = [found[k][1] for k in range(len(names))]
    assert len(set(firsts)) == len(names) and not set(firsts) & set(names)
    assert found[90][1] == found[names.index("Adam")][1]


def test_stages_judge_each_text_of_an_id(spark, tmp_path):
    # Documents loaded twice, without an id, or with an id that two texts share; all made up.
    one, two, three, item = (made_text(200 + k, 60) for k in range(4))
    near = one.replace(one.split()[30], "changed", 1)
    docs = frame(spark, [(1, one), (1, one), (2, near), (1, two), (None, three), (None, three), (None, two)])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (1, two), (0, three)])

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, [(None, item), (5, item), (5, one), (None, two)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, one), (None, two)}

    known = [(k, made_text(300 + k, 40), "en") for k in range(30)]
    docs = spark.createDataFrame(known + [(None, "12 !?", None), (3, "", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {row[:2] for row in known}


def test_empty_tables(spark):
    none = frame(spark, [])
    ranks = {bytes((k,)): k for k in range(256)}
    for found in (near_copies.near_copies(none), repeats.cut_repeats(none), lines.drop_repeated_lines(none),
                  licenses.find_licenses(none), cleaning.clean_lines(none), bpe.encode_documents(none, ranks),
                  surrogates.replace_personal_data(none, "key"), language.predict_language(none, language.train(
                      spark.createDataFrame([], "doc_id long, text string, lang string")))):
        assert found.count() == 0


def test_persons_are_replaced_wherever_they_are_named(spark):
    """Made-up persons and numbers."""
    texts = {1: "Mr. John Smith called. Later Smith said that John would pay. Call (555) 010-4477 or 555-010-4478.",
             2: "Mr. Jean-Paul Martin met Mr. O'Neil and Dr. Maria Lopez.", 3: "The Smith family has no title here.",
             4: "Pay to DE89 3704 0044 0532 0130 00, that is DE89370400440532013000."}
    found = surrogates.replace_personal_data(frame(spark, texts.items()), "a key made up for the test").collect()
    found = {r.doc_id: r for r in found}
    for name in ("John", "Smith", "4477", "4478"):
        assert name not in found[1].text
    first, family = re.match(r"Mr\. (\w+) (\w+) called", found[1].text).groups()
    assert f"Later {family} said that {first} would pay" in found[1].text
    assert re.search(r"Call \(\d{3}\) \d{3}-\d{4} or \d{3}-\d{3}-\d{4}\.$", found[1].text)
    assert not re.search("Jean|Paul|Martin|Neil|Maria|Lopez", found[2].text)
    assert found[3].text == texts[3] and found[3].n_entities == 0
    spaced, plain = re.match(r"Pay to (DE[\d ]+), that is (DE\d+)\.", found[4].text).groups()
    assert spaced.replace(" ", "") == plain != "DE89370400440532013000"


def test_long_entities_are_replaced(spark):
    """Made up: an address with 5,000 domain labels and a secret of 300,000 characters."""
    texts = [(1, "a@b" + ".c" * 5000), (2, "password=" + "aB3" * 100_000)]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame(spark, texts), "made up").collect()}
    assert re.fullmatch(r"[a-z]@[a-z]+\.example", found[1])
    assert re.fullmatch(r"password=([a-z][A-Z]\d){100000}", found[2]) and found[2] != texts[1][1]


def test_small_groups_link_like_large_ones():
    chooser = random.Random(9)
    base = "the quick brown fox jumps over the lazy dog again and again"
    rows = ["".join(chooser.choice("xyz") if chooser.random() < 0.02 else c for c in base) for _ in range(12)]
    sets = [np.unique(lines._shingles(lines._codes(row))) for row in rows]

    def groups(links):
        label = list(range(12))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(k for k in range(12) if label[k] == x) for x in label}

    few = lines.few_links(list(range(12)), rows, 80)
    many = lines.similar_links(np.arange(12), sets, np.zeros(12, bool), 80)
    assert 1 < len(groups(few)) < 12 and groups(few) == groups(many)
