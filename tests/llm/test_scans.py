"""Benchmark passages and license wordings against brute force."""

import re

from reviewprep.llm.decontaminate import contamination, remove_contaminated
from reviewprep.llm.license_scan import scan_licenses, wordings
from reviewprep.llm.license_templates import NOTICES, PHRASES

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def places(found, phrase):
    return [i for i in range(len(found) - len(phrase) + 1) if found[i : i + len(phrase)] == phrase]


def brute_contamination(text, items):
    found, hit, ids = words(text), set(), set()
    for item_id, item in items:
        known = words(item)
        for at in range(max(1, len(known) - 9)) if known else ():
            for place in places(found, known[at : at + 10]):
                hit.update(range(place, place + len(known[at : at + 10])))
                ids.add(str(item_id))
    return len(found), len(hit), sorted(ids)


def test_contamination_equals_brute_force(spark, documents, small_dir):
    short = spark.createDataFrame([(900, "the of"), (901, "?!"), (902, None)], "item_id long, text string")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet").limit(12).union(short)
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    docs = documents.where("length(text) < 1500")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, benchmark).collect()}
    assert got == {r.doc_id: brute_contamination(r.text, items) for r in docs.collect()}
    assert any(hits for _, hits, _ in got.values())
    kept = {r.doc_id for r in remove_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, (_, hits, _) in got.items() if not hits}


def test_odd_documents_and_benchmarks(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "another line"), (1, "another line"), (None, "no id")], "item_id long, text string")
    rows = contamination(odd_docs, benchmark).collect()
    assert len(rows) == odd_docs.count()
    assert sorted((r.n_hit, r["items"]) for r in rows if r.n_hit) == [(2, []), (2, ["1"]), (2, ["1"])]
    left = remove_contaminated(odd_docs, benchmark)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 3
    assert remove_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert contamination(odd_docs.limit(0), benchmark).collect() == []


def test_phrases_equal_brute_force(spark, make_docs, documents):
    extra = [(10_000, "CC BY cc by. All rights, reserved - all rights reserved"), (10_001, "general public general public license")]
    docs = documents.select("doc_id", "text").union(make_docs(extra).select("doc_id", "text"))
    for r in scan_licenses(docs, wordings(spark)).join(docs, "doc_id").collect():
        starts = {label: places(words(r.text), phrase.split()) for phrase, label in PHRASES.items()}
        every = [i for x in starts.values() for i in x]
        assert (r.n_words, r.n_base) == (len(words(r.text)), len(every))
        assert (r.first_word, r.last_word) == ((min(every), max(every)) if every else (None, None))
        assert r.base_labels == sorted(label for label, x in starts.items() if x)
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1


def test_edited_notice_is_found(spark, make_docs):
    text = ("intro words Redistribution and use in source and in binary forms, with or without any modification, are permitted "
            "provided that the following conditions are met: end")
    rows = {r.doc_id: r for r in scan_licenses(make_docs([(1, text), (2, "source and binary forms")]), wordings(spark)).collect()}
    assert rows[1].labels == ["bsd"] and rows[1].n_base == 0 and 0.5 < rows[1].score < 1
    assert rows[2].labels == []


def test_notices_with_one_edit_are_found(spark, make_docs):
    texts, want = [], []
    for label, notice in NOTICES:
        known = words(notice)
        for i, word in enumerate(known):  # made-up edits: a word added, left out or changed
            edits = [[*known[:i], "other", *known[i:]], [*known[:i], *known[i + 1 :]], [*known[:i], "other", *known[i + 1 :]]]
            # Without a word that names the license, a notice may be one of another license.
            edits = edits[:1] if word in words(label) else edits
            texts += [" ".join(["some", "words", "before", *edit, "and", "after"]) for edit in edits]
            want += [label] * len(edits)
    texts += ["Licensed under the MIT License", "Licensed under the Apache License 2.0", "Licensed under Apache License, Version 2.0"]
    want += ["mit", "apache-2.0", "apache-2.0"]
    texts += ["Released under the BSD License", "Licensed under CC BY 4.0"]
    rows = {r.doc_id: r for r in scan_licenses(make_docs(list(enumerate(texts))), wordings(spark)).collect()}
    assert [texts[i] for i, label in enumerate(want) if label not in rows[i].labels or not 0 < rows[i].score <= 1] == []
    assert rows[len(want)].labels == [] and rows[len(want) + 1].labels == ["cc-by"]
    whole = scan_licenses(make_docs(list(enumerate(text for _, text in NOTICES))), wordings(spark)).collect()
    assert {r.score for r in whole} == {1.0}


def test_odd_documents_in_license_scan(spark, odd_docs):
    assert scan_licenses(odd_docs, wordings(spark)).count() == odd_docs.count()
    assert scan_licenses(odd_docs.limit(0), wordings(spark)).collect() == []
