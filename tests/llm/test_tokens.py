"""Token counts and packing: exact round trips, and equality with the tokenizer's own library."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from reviewprep.llm.packing import pack_documents, plan_sequences
from reviewprep.llm.token_counts import count_section_tokens
from reviewprep.llm.tokens import TextEncoder

# Made-up texts with awkward white space and signs.
TEXTS = ["", "  a  b", " x ", "a\n\n b", "it's  'round \t\n x", "<|endoftext|> hi", "a<|endoftext|>b", "x  <|endoftext|>\n\n<|endoftext|", "日本語 text", "x  y 12.5%", None]


def test_ids_equal_the_tokenizer(tokenizer, documents):
    encoder, own = TextEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    for text in TEXTS + [r.text for r in documents.limit(60).collect()]:
        ids = encoder.encode(text)
        assert ids.tolist() == own.encode(text or "", add_special_tokens=False).ids
        assert encoder.byte_lengths()[ids].sum() == len((text or "").encode())


def test_sections_add_up(tokenizer, documents, odd_docs):
    encoder = TextEncoder(tokenizer)
    for rule in ("start", "end"):
        rows = count_section_tokens(documents, tokenizer, rule).groupBy("doc_id").agg({"n_tokens": "sum", "n_chars": "sum", "*": "count"})
        for r in rows.join(documents, "doc_id").collect():
            assert r["sum(n_tokens)"] == len(encoder.encode(r.text))
            assert r["sum(n_chars)"] == len(r.text) and r["count(1)"] == r.text.count("\n") + 1
    assert count_section_tokens(odd_docs, tokenizer).where("section = 0").count() == odd_docs.count()
    assert count_section_tokens(odd_docs.limit(0), tokenizer).collect() == []


def test_packing_is_gapless_and_complete(tokenizer, documents, odd_docs):
    for docs in (documents, odd_docs):
        pieces = pack_documents(docs, tokenizer).collect()
        encoder, by_sequence, by_doc = TextEncoder(tokenizer), {}, {}
        for p in pieces:
            by_sequence.setdefault(p.sequence_id, []).append(p)
            by_doc.setdefault(p.doc_id, []).append(p)
        for members in by_sequence.values():
            end = 0
            for p in sorted(members, key=lambda p: p.offset):
                assert p.offset == end
                end += p.length
            assert end <= 1024
        total = 0
        for r in docs.collect():
            ids = np.append(encoder.encode(r.text), np.array(2, "<u4"))
            total += len(ids)
            own = {p.piece: p for p in by_doc[r.doc_id] if zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32}
            assert sum(p.length for p in own.values()) == len(ids)
            assert all(p.length == 1024 for i, p in own.items() if i)
        assert sum(p.length for p in pieces) == total
        assert len(by_sequence) <= -(-total // 1024) * 1.05 + 1
    assert pack_documents(odd_docs.limit(0), tokenizer).collect() == []


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(3)
    histogram = {int(n): int(c) for n, c in zip(rng.choice(1024, 300, replace=False) + 1, rng.integers(1, 900, 300))}
    used = {}
    for pattern, n in plan_sequences(histogram):
        assert sum(pattern) <= 1024 and n > 0
        for length in pattern:
            used[length] = used.get(length, 0) + n
    assert used == histogram
    assert plan_sequences({}) == []
