"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How such tokenizers split a text before they merge bytes: contractions, then letters, numbers
# or other signs with a space before them, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPACES = r"|\s+(?!\S)|\s+"
# Where no two white-space characters meet, this splits alike and needs no look-ahead.
LONE_SPACES = r"|\s"
SPACES_MEET = re.compile(r"\s\s")


def vocabulary_bytes(path: str) -> dict[bytes, int]:
    """The tokens of a ``tokenizer.json`` as bytes, with their ids.

    The file writes each byte as one character: the visible ones of Latin-1 as themselves, the
    others, in order, as the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    visible = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    hidden = sorted(set(range(256)) - visible)
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class TextEncoder:
    """Encodes whole texts. Where the string of an added token, such as an end-of-text mark,
    stands in a text, it gives that token's id."""

    def __init__(self, path: str):
        self.path, self.vocabulary = path, vocabulary_bytes(path)
        with open(path, encoding="utf-8") as file:
            self.added = {token["content"]: token["id"] for token in json.load(file).get("added_tokens") or []}
        self.vocabulary |= {token.encode(): i for token, i in self.added.items()}
        make = lambda pattern: tiktoken.Encoding(
            path, pat_str=PIECES + pattern, mergeable_ranks=self.vocabulary, special_tokens={})
        self.any_text, self.lone_spaces = make(SPACES), make(LONE_SPACES)

    @cached_property
    def with_added(self) -> Tokenizer:
        """The tokenizer's own library: slower, but it knows how each added token is matched."""
        return Tokenizer.from_file(self.path)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers; none for a null."""
        text = text or ""
        if any(token in text for token in self.added):
            return np.array(self.with_added.encode(text, add_special_tokens=False).ids, "<u4")
        encoding = self.any_text if SPACES_MEET.search(text) else self.lone_spaces
        return np.array(encoding.encode_ordinary(text), "<u4")

    def byte_lengths(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        lengths = np.zeros(max(self.vocabulary.values()) + 1, np.int64)
        lengths[list(self.vocabulary.values())] = [len(token) for token in self.vocabulary]
        return lengths
