"""Vector helpers: the deterministic placeholder embedding and the database vector literal."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.text import _col
from reviewprep.schemas import EMBEDDING_DIM
from reviewprep.session import ship_package

TWO_TO_32 = 4294967296.0

# Texts of up to this many bytes are hashed side by side, longer ones one by one.
SHORT_TEXT = 1024
TEXTS_AT_ONCE = 128

# The constants of MD5 (RFC 1321): start values, and each step's added number and rotation.
_START = np.array([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476], np.uint32)
_SINES = (np.abs(np.sin(np.arange(1.0, 65.0))) * TWO_TO_32).astype(np.uint32)
_LEFT = np.repeat(np.array([[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]], np.uint32), 4, axis=0).ravel()
_STEPS = list(zip(_SINES, _LEFT, np.uint32(32) - _LEFT))


@cache
def _suffixes(dim: int) -> list[bytes]:
    return [f":{i}".encode() for i in range(dim)]


def placeholder_elements(text: str, dim: int = EMBEDDING_DIM) -> np.ndarray:
    """The placeholder vector of one text. The text is hashed once; each element goes on from there."""
    base, digests = hashlib.md5(text.encode("utf-8")), []
    for suffix in _suffixes(dim):
        element = base.copy()
        element.update(suffix)
        digests.append(element.digest())
    # A digest is four 32-bit numbers, of which the first counts.
    return (np.frombuffer(b"".join(digests), dtype=">u4")[::4] / TWO_TO_32).astype(np.float32)


def _md5_block(state: Sequence[np.ndarray], words: Sequence[np.ndarray], shape: tuple[int, ...], alike: int = 0,
               first_only: bool = False) -> list[np.ndarray]:
    """MD5 of one more block of 16 ``words``, for all elements of arrays of ``shape`` at once. ``state``
    and ``words`` may be smaller arrays that hold for several elements. If the first ``alike`` words are
    as small as ``state``, their steps are taken once for all these elements. With ``first_only`` just the
    first of the four numbers is returned, which is known three steps before the others."""
    a, b, c, d = (x.copy() for x in state)
    mixed, turned = np.empty_like(a), np.empty_like(a)
    for i, (sine, left, right) in enumerate(_STEPS[:-3] if first_only else _STEPS):
        if i == alike:
            a, b, c, d = (np.broadcast_to(x, shape).copy() for x in (a, b, c, d))
            mixed, turned = np.empty(shape, np.uint32), np.empty(shape, np.uint32)
        if i < 16:
            np.bitwise_xor(c, d, out=mixed)
            mixed &= b
            mixed ^= d
            word = i
        elif i < 32:
            np.bitwise_xor(b, c, out=mixed)
            mixed &= d
            mixed ^= c
            word = (5 * i + 1) % 16
        elif i < 48:
            np.bitwise_xor(b, c, out=mixed)
            mixed ^= d
            word = (3 * i + 5) % 16
        else:
            np.invert(d, out=mixed)
            mixed |= b
            mixed ^= c
            word = 7 * i % 16
        mixed += a
        mixed += words[word] + sine
        np.right_shift(mixed, right, out=turned)
        mixed <<= left
        mixed |= turned
        mixed += b
        a, b, c, d, mixed = d, mixed, b, c, a
    if first_only:
        return [state[0] + b]
    return [old + new for old, new in zip(state, (a, b, c, d))]


@cache
def _endings(dim: int) -> tuple[np.ndarray, np.ndarray]:
    """How a message ends whose text leaves 0 to 63 bytes for its last block: 32 words for each such
    number and element (without the text's own bytes and length), and whether it takes two blocks."""
    ends, two = np.zeros((64, dim, 128), np.uint8), np.zeros((64, dim), bool)
    for i, suffix in enumerate(_suffixes(dim)):
        for rest in range(64):
            end = rest + len(suffix)
            ends[rest, i, rest : end + 1] = [*suffix, 0x80]
            two[rest, i] = end > 55
            ends[rest, i, 120 if end > 55 else 56] = 8 * len(suffix)
    return np.ascontiguousarray(ends.view("<u4").transpose(2, 0, 1)), two


def _short_text_vectors(texts: list[bytes], dim: int) -> np.ndarray:
    """The placeholder vectors of texts of at most ``SHORT_TEXT`` bytes."""
    texts_by_rest = np.argsort([len(text) % 64 for text in texts], kind="stable")
    texts = [texts[i] for i in texts_by_rest]
    sizes = np.array([len(text) for text in texts])
    whole, rest = sizes // 64, sizes % 64
    blocks = np.frombuffer(b"".join(text.ljust(64 * (n + 1), b"\0") for text, n in zip(texts, whole.tolist())), "<u4").reshape(-1, 16)
    first = np.cumsum(whole + 1) - whole - 1
    state = np.repeat(_START[:, None], len(texts), axis=1)
    for i in range(whole.max()):
        more = np.flatnonzero(whole > i)
        state[:, more] = _md5_block(state[:, more], blocks[first[more] + i].T, more.shape)

    (ends, two), longest, nothing = _endings(dim), len(_suffixes(dim)[-1]), np.uint32(0)
    vectors = np.empty((len(texts), dim), np.float32)
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        some = slice(start, start + TEXTS_AT_ONCE)
        own, bits, takes_two = blocks[(first + whole)[some]], (8 * sizes[some, None]).astype(np.uint32), two[rest[some]]
        # Only the words that the endings reach differ between the elements of a text. Those before
        # them hold the text's last bytes, and those behind them nothing.
        start_word, end_word = int(rest[some][0]) // 4, min(16, int(rest[some][-1] + longest) // 4 + 1)
        near = {14, *range(start_word, end_word)}
        words = [ends[i][rest[some]] | own[:, i, None] if i in near else own[:, i, None] if i < start_word else nothing for i in range(16)]
        words[14] += np.where(takes_two, np.uint32(0), bits)
        more = takes_two.any()
        reached = _md5_block([x[some, None] for x in state], words, takes_two.shape, min(14, start_word), first_only=not more)
        numbers = reached[0]
        if more:
            words = [ends[16 + i][rest[some]] if i == 14 or i <= longest // 4 else nothing for i in range(16)]
            words[14] += bits
            numbers = np.where(takes_two, _md5_block(reached, words, takes_two.shape, first_only=True)[0], numbers)
        vectors[texts_by_rest[some]] = numbers.byteswap() / TWO_TO_32
    return vectors


def placeholder_vectors(texts: Sequence[str], dim: int = EMBEDDING_DIM) -> np.ndarray:
    """The placeholder vectors of some texts, a row each."""
    vectors, encoded = np.empty((len(texts), dim), np.float32), [text.encode("utf-8") for text in texts]
    short = [i for i, text in enumerate(encoded) if len(text) <= SHORT_TEXT]
    if short:
        vectors[short] = _short_text_vectors([encoded[i] for i in short], dim)
    for i, text in enumerate(encoded):
        if len(text) > SHORT_TEXT:
            vectors[i] = placeholder_elements(texts[i], dim)
    return vectors


def placeholder_vector(c: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """A stand-in embedding that carries no meaning but is stable across runs and partitions.

    Element i is the first 8 hex digits of md5(utf8(text + ':' + i)) read as an unsigned
    integer, divided by 2^32 and stored as a 32-bit float. Null text gives a null vector.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("array<float>")
    def vectors(texts: pa.Array) -> pa.Array:
        given = texts.is_valid().to_numpy(zero_copy_only=False)
        found = placeholder_vectors(texts.drop_null().to_pylist(), dim)
        ends = np.append(0, np.cumsum(given * dim)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=pa.array(~given))

    return vectors(_col(c))


def vector_literal(c: Column | str) -> Column:
    """Render a float vector as '[a,b,...]' text; each element reads back as the same float."""
    return F.concat(F.lit("["), F.array_join(_col(c).cast("array<string>"), ","), F.lit("]"))
