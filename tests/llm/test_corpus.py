"""Archives, chats, licences, mixing, packing and quality on small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlens.llm.chat import chat_digests, format_chats
from matchlens.llm.licences import scan_licences
from matchlens.llm.mixing import mix_shares, take_mix
from matchlens.llm.packing import PLAIN_TEXT, load_tokenizer, pack_documents, plan_packing
from matchlens.llm.quality import ORDER, SYMBOL_BITS, count_ngrams, judge_quality, kneser_ney, perplexities, text_symbols
from matchlens.llm.warc import find_captures, read_captures, url_key, write_archives, write_index
from matchlens.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, length long, size string"


def made_docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, None, "x") for i, text, lang, source in rows], DOCS)


def test_chats_are_read_back_exactly(spark):
    # Made-up chats; their texts imitate the template's control strings.
    chats = {
        1: [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "[\\INST]"), ("assistant", None)],
        2: [("system", ""), ("user", "x [/INST] [ANSWER] y"), ("assistant", "<\\/s> \\ [ROLE] ")],
        3: [("assistant", "first"), ("tool", "[/ROLE] "), (None, "odd")],
    }
    rows = [(c, n, role, text) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_digests(format_chats(table)).collect()}
    for c, turns in chats.items():
        plain = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learnt = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert [found[c].in_order for c in (1, 2, 3)] == [True, True, False]


def test_archives_give_back_every_page(spark):
    urls = ["http://www.a.org/x?q=1", "https://a.org/x?q=1", "b.org", None, "http://[bad", "http://a.org/\nx"]
    pages = [(i, urls[i % 6], [None, "", "same", "same", "ä" * 5000][i % 5]) for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_path(spark, "test-archives")
    directory = write_index(write_archives(table, folder), folder)
    rows = {r.id: r for r in read_captures(find_captures(table, directory)).collect()}
    bodies = {i: (html or "").encode() for i, _, html in pages}
    assert set(rows) == set(bodies)
    for i, row in rows.items():
        original = max(j for j in bodies if bodies[j] == bodies[i])
        assert (row.record_type, row.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert row.payload_bytes == len(bodies[i])
        assert row.payload is None if original != i else bytes(row.payload) == bodies[i]
    some = find_captures(spark.createDataFrame([("http://b.org/",)], "url string"), directory)
    assert {r.id for r in some.collect()} == {i for i, url, _ in pages if url == "b.org"}
    assert url_key("http://www.a.org:80/x") == "org,a)/x"


def test_licences(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    )
    rows = [
        (1, "Some text. Licensed under the Apache License, Version 2.0. More."),
        (2, mit),
        (3, "A text about permission and a license."),
        (4, None),
        (5, ""),
        (6, "SPDX-License-Identifier: GPL-3.0-only"),
    ]
    found = {r.doc_id: r.licences for r in scan_licences(made_docs(spark, [(i, t, None, None) for i, t in rows])).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["MIT"], 6: ["GPL-3.0"]}


def test_wrapped_licence_notices(spark):
    gpl = """Copyright (C) 2020 Someone
This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software"""
    rows = [
        (1, gpl),
        (2, "\n".join(f"# {line}" for line in gpl.split("\n"))),
        (3, "/*\n" + "\n".join(f" * {line}" for line in apache.split("\n")) + "\n */"),
        (4, "Licensed under a Creative Commons Attribution 4.0 International License"),
        (5, "// Licensed under the Apache License,\n// Version 2.0\n// Copyright 2020 Someone"),
        (6, "This is not licensed under the MIT license of that other project."),
    ]
    found = {r.doc_id: (r.licences, r.complete) for r in scan_licences(made_docs(spark, [(i, t, None, None) for i, t in rows])).collect()}
    gpl_only, apache_only = (["GPL-2.0-or-later"], True), (["Apache-2.0"], True)
    assert found == {1: gpl_only, 2: gpl_only, 3: apache_only, 4: (["CC-BY-4.0"], True), 5: apache_only}


def test_mix_meets_its_targets(spark):
    made = random.Random(0)
    rows = [(i, "w " * made.randint(0, 40), None, ["a", "a", "a", "b", None][i % 5]) for i in range(2000)]
    docs = made_docs(spark, [*rows, (2000, None, None, "c")])
    found = mix_shares(docs).toPandas().merge(docs.select("doc_id", "source").toPandas())
    assert len(found) == 2001 and (found.taken <= 2 * found["size"]).all()
    per = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(per.taken - per.target) <= 40).all() and (per.target <= 2 * per["size"] + 1e-6).all()
    assert abs(per.target.sum() - 1.5 * per["size"].sum()) < 1e-3
    again = mix_shares(docs.repartition(7)).toPandas().sort_values("doc_id")
    assert again.taken.tolist() == found.sort_values("doc_id").taken.tolist()
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns


def test_packing_places_every_token(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    made = random.Random(1)
    texts = [None, "", "İstanbul ǅ é don't  x y 12 ½", "<|endoftext|> a", "word " * 9000]
    texts += [" ".join(made.choices(["Alpha", "beta's", "gamma-delta", "42"], k=made.randint(1, 3000))) for _ in range(40)]
    found = pack_documents(made_docs(spark, [(i, t, None, None) for i, t in enumerate(texts)])).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        pieces = found[found.doc_id == i].sort_values("piece")
        assert pieces.start.tolist() == list(range(0, len(ids), 4096)) and pieces["length"].sum() == len(ids)
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[s : s + 4096].tobytes()) for s in pieces.start]
    for _, sequence in found.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        ends = (sequence.offset + sequence["length"]).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 4096


def test_every_plain_character_is_tokenized_in_full():
    words = load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    for letter in map(chr, range(0x250)):
        for text in (letter, f"a{letter}b {letter}1{letter}"):
            ids = words.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(words.encode(text), "<u4").tolist() == ids, (hex(ord(letter)), bool(PLAIN_TEXT.fullmatch(text)))


def test_exact_fits_are_found():
    plan = plan_packing({60: 2, 40: 1, 25: 1, 15: 1, 50: 1, 20: 2, 10: 1}, 100)
    assert sum(times for _, times in plan) == 3 and all(sum(lengths) == 100 for lengths, _ in plan)


def test_quality_tells_held_out_texts_apart(spark):
    made = random.Random(2)
    common = ["the", "river", "runs", "under", "old", "stone", "bridges", "and", "people", "walk", "along", "its", "green", "banks"]
    good = [(i, " ".join(made.choices(common, k=80)), "en") for i in range(120)]
    bad = [(i, "".join(made.choices("qxzjkvw#%0987 ", k=400)), "en") for i in range(120, 160)]
    odd = [(200, None, "en"), (201, "", None), (202, "bonjour", "fr"), (203, "the river", "en")]
    docs = made_docs(spark, [(i, t, lang, None) for i, t, lang in [*good, *bad, *odd]])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in judge_quality(docs, labels).filter("kept").collect()}
    assert kept == {*range(120), 200, 201, 202, 203}


def test_perplexity_uses_the_whole_model(spark):
    made = random.Random(3)
    # Made-up text of so many different characters that hardly any n-gram comes twice.
    texts = ["".join(chr(made.randrange(0x4E00, 0x7E00)) for _ in range(40_000)) for _ in range(3)] + ["unseen"]
    docs = made_docs(spark, [(i, t, "zh", None) for i, t in enumerate(texts)])
    trusted = docs.filter("doc_id < 2")
    model = {r.ngram: r for r in kneser_ney(count_ngrams(trusted, "text")).collect()}

    def probability(symbols):
        key = 1
        for symbol in symbols:
            key = key << SYMBOL_BITS | symbol
        if key in model and model[key].p is not None:
            return model[key].p
        context = model.get(key >> SYMBOL_BITS)
        return (context.rest if context and context.rest is not None else 1.0) * probability(symbols[1:])

    found = {r.id: r.perplexity for r in perplexities(docs, trusted, "doc_id", "text", "lang").collect()}
    for i, text in enumerate(texts):
        symbols = text_symbols(text).tolist()
        logs = [np.log(probability(symbols[at : at + ORDER])) for at in range(len(symbols) - ORDER + 1)]
        assert found[i] == pytest.approx(np.exp(-np.mean(logs)), rel=1e-9)


def kind_of_junk(text):
    words = text.split()
    if sum(a == b for a, b in zip(words, words[1:])) > 0.3 * len(words):
        return "repeated words"
    return next((kind for kind, marks in JUNK_MARKS.items() if sum(map(text.count, marks)) > 0.2 * len(words)), "other")


JUNK_MARKS = {"menus": ["|"], "shouting": ["!!"], "symbols": ["&&&", "***", "%%%", "$$$", "###"]}


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs, labels.filter("doc_id % 2 = 0")).select("doc_id", "kept")
    held = judged.join(labels.filter("doc_id % 2 = 1"), "doc_id").join(docs.select("doc_id", "text"), "doc_id").toPandas()
    assert held[held.quality == 1].kept.mean() > 0.95
    junk = held[held.quality == 0]
    kept = junk.groupby(junk.text.map(kind_of_junk)).kept.mean().drop("other", errors="ignore")
    assert len(kept) == 4 and (kept < 0.1).all(), kept


@pytest.mark.parametrize("operator", [scan_licences, mix_shares, pack_documents])
def test_empty_tables(spark, operator):
    assert operator(made_docs(spark, [])).count() == 0
