"""Near-duplicate documents and repeated lines against brute force."""

import itertools
import re

import numpy as np
import pandas as pd

from reviewprep.llm import near_duplicates as near_duplicates_module
from reviewprep.llm.components import connected_components
from reviewprep.llm.line_dedup import drop_repeated_lines
from reviewprep.llm.near_duplicates import link_block, near_duplicates, settle_blocks
from reviewprep.llm.shingles import character_runs, character_set, fewest_matches, shingle_set, signature

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_components(rows, words, percent):
    sets, root = {}, {i: i for i, _ in rows}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_groups_equal_brute_force(spark, documents):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, words=4).collect()}
    assert got == brute_components([(r.doc_id, r.text) for r in documents.collect()], 4, 80)


def test_group_of_edited_copies_equals_brute_force(make_docs):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):  # made-up copies with none to many changed words
        words = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 9)):
            words[at] = f"edit{rng.integers(10**6)}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(make_docs(rows), words=4).collect()}
    assert got == brute_components(rows, 4, 80)


def test_blocks_without_others_give_no_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", 20)
    texts = [(i, 100, " ".join(f"w{j}" for j in range(at, at + 104))) for i, at in enumerate((0, 2, 500))]
    open_rows = spark.createDataFrame([(9, i, i, 0) for i in range(3)], "bucket long, id long, component long, main long")
    links = settle_blocks(open_rows, spark.createDataFrame(texts, "id long, n_shingles long, text string"), 5, 80).collect()
    assert {tuple(sorted(r)) for r in links} == {(0, 1)}


def test_a_crowd_of_similar_texts_gives_few_links():
    words = [f"w{i}" for i in range(200)]
    # Made-up texts: 60 that differ in one word, and one that is like none.
    texts = [" ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(60)] + ["something else altogether here"]
    rows = pd.DataFrame({"id": range(61), "component": range(61), "text": texts, "apart": False})
    links = link_block(pd.concat([rows, rows.assign(apart=True)]), 4, 80)
    assert len(links) == 59
    groups = {frozenset([i]) for i in range(61)}
    for a, b in links.itertuples(index=False):
        one, other = (next(g for g in groups if i in g) for i in (a, b))
        groups = groups - {one, other} | {one | other}
    assert groups == {frozenset(range(60)), frozenset([60])}


def test_odd_documents(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.n_shingles for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert all(r.component_id == r.doc_id and r.kept for r in rows)
    assert near_duplicates(odd_docs.limit(0)).collect() == []


def test_signature_estimates_similarity():
    a, b = (shingle_set(" ".join(f"w{i}" for i in range(*ends)), 1) for ends in ((0, 900), (100, 1000)))
    assert abs((signature(a, 2000) == signature(b, 2000)).mean() - 0.8) < 0.04
    assert fewest_matches(45, 0.8, 1e-6) < fewest_matches(45, 0.8, 1e-2) < 36


def test_character_runs_are_those_of_each_line():
    lines = ["", "a", "b", "abcdefgh", "abcdefghi", "bcdefghi", "acbdefgh", "äöü😀äöü😀ä", "x" * 50]
    hashes, starts = character_runs(lines, 8)
    runs = [[line[i : i + 8] for i in range(max(1, len(line) - 7))] for line in lines]
    assert list(np.diff([*starts, len(hashes)])) == [len(r) for r in runs]
    pairs = set(zip(itertools.chain(*runs), hashes.tolist()))
    assert len(pairs) == len({run for run, _ in pairs}) == len({h for _, h in pairs})
    assert [len(character_set(line, 8)) for line in lines] == [len(set(r)) for r in runs]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(202, 203), (203, 204), (204, 202), (300, 300)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {i: 202 for i in (202, 203, 204)}


def test_repeated_and_similar_lines_go(make_docs):
    line = " ".join(f"common{i}" for i in range(40))
    docs = make_docs([(1, f"alone one\n{line}"), (2, f"{line}\n\nalone two"), (3, line.replace("common7 ", "changed ")),
                      (4, "twice\ntwice"), (5, " ".join(f"other{i}" for i in range(40)))])
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: f"alone one\n{line}", 2: "\nalone two", 3: "", 4: "twice", 5: " ".join(f"other{i}" for i in range(40))}


def test_similar_lines_of_every_length_go(make_docs):
    rng = np.random.default_rng(8)
    shingles = lambda line: {line[i : i + 8] for i in range(max(1, len(line) - 7))}
    rows, sizes = [], {}
    for size in [*range(1, 21)] * 12:  # made-up lines, each with a copy that has one letter or word changed
        letters = lambda n: "".join(chr(x) for x in rng.integers(97, 123, n))
        words = [letters(rng.integers(5, 12)) for _ in range(size)]
        if size == 1:
            words = [letters(20)]
        if size == 20:  # a script without spaces
            words = ["".join(chr(x) for x in rng.integers(0x0E01, 0x0E2F, 90))]
        line = " ".join(words)
        copies = [line[:-1] + "#", line + "#", "#" + line, line + " x", " ".join([*words[:-1], letters(4)])]
        copies = [x for x in copies if 10 * len(shingles(x) & shingles(line)) >= 8 * len(shingles(x) | shingles(line))]
        if copies:
            sizes[len(rows) + 1] = size
            rows += [(len(rows), line), (len(rows) + 1, copies[rng.integers(len(copies))])]
    left = {r.doc_id: r.text for r in drop_repeated_lines(make_docs(rows)).collect()}
    found = {size: np.mean([left[i] == "" for i in sizes if sizes[i] == size]) for size in set(sizes.values())}
    assert len(found) == 20 and all(found[size] == 1 for size in (1, 2)) and min(found.values()) > 0.9, found


def test_odd_lines(odd_docs):
    got = drop_repeated_lines(odd_docs)
    assert got.columns == odd_docs.columns
    assert sorted(got.collect(), key=repr) == sorted(odd_docs.collect(), key=repr)  # nothing repeats but a whole row
    assert drop_repeated_lines(odd_docs.limit(0)).collect() == []
