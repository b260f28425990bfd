"""Count the tokens of each section of a document, with the document encoded once.

Encoding sections one by one gives other tokens than training sees. Here the whole document is
encoded, every token is mapped to the characters that it stands for, and these spans are
joined to those of the sections (the document's lines). A token that runs over a boundary is
given to a section by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.llm.tokens import TextEncoder

SCHEMA = "doc_id long, section int, start long, n_chars long, n_tokens long, n_crossing long"
TEXTS_AT_ONCE = 256


def section_tokens(text: bytes, ids: np.ndarray, lengths: np.ndarray, rule: str) -> tuple[np.ndarray, ...]:
    """Start and length in characters, tokens and crossing tokens of each line of ``text``.

    A line feed belongs to the line that it ends. A token that crosses a boundary counts for
    the section where it starts (rule "start") or ends ("end"); ``n_crossing`` counts it there.
    """
    raw = np.frombuffer(text, np.uint8)
    bounds = np.concatenate(([0], np.flatnonzero(raw == 10) + 1))
    ends = np.cumsum(lengths[ids])
    first = np.searchsorted(bounds, ends - lengths[ids], "right") - 1
    last = np.searchsorted(bounds, ends - 1, "right") - 1
    own = first if rule == "start" else last
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    starts = chars[bounds]
    return (starts, np.diff(starts, append=chars[-1]), np.bincount(own, minlength=len(bounds)),
            np.bincount(own[first != last], minlength=len(bounds)))


def count_section_tokens(docs: DataFrame, tokenizer_path: str, rule: str = "start") -> DataFrame:
    """One row for each line of each row of ``docs`` (doc_id, text, any others): doc_id,
    section (from 0), start and n_chars (its place in the text, in characters), n_tokens and
    n_crossing (those of them that reach into another line). The sections of a document add up
    to the tokens of its whole text.

    A null or empty text is one empty section without tokens.
    """
    if rule not in ("start", "end"):
        raise ValueError(f"no such rule: {rule}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        lengths = encoder.byte_lengths()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [text or "" for text in part.column("text").to_pylist()]
                found = [section_tokens(text.encode(), encoder.encode(text), lengths, rule) for text in texts]
                sizes = [len(x[0]) for x in found]
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)]
                doc_ids = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(texts)), sizes)))
                sections = pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, sections, *columns], ["doc_id", "section", "start", "n_chars", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, SCHEMA)
