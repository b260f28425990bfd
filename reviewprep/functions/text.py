"""Text normalization as native Spark expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewprep.schemas import NO_DESCRIPTION

# The characters Python's str methods treat as white space, as a Java regex class body:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. Java's own \s covers only part of them.
WHITE_SPACE = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same characters as a string, without the plain space, for a per-character mapping.
WHITE_SPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    if c != 0x20
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (the full class above, not only ' ')."""
    return F.regexp_replace(_col(c), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def normalize_text(c: Column | str) -> Column:
    """Lowercase, keep only a-z and white space, collapse white space runs to one space, trim.

    Lowercasing comes first and uses full Unicode rules, so U+0130 and U+212A become ASCII
    letters before the filter. Digits, punctuation, accented letters, emoji and CJK are
    deleted, not replaced by a space. Null stays null. Idempotent.
    """
    lowered = F.lower(_col(c))
    # Map every white space character to ' ' first: the regexes below then use ASCII-only
    # classes, which the JVM matches with a table lookup instead of a chain of range tests.
    spaced = F.translate(lowered, WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    letters = F.regexp_replace(spaced, "[^a-z ]+", "")
    return F.trim(F.regexp_replace(letters, " {2,}", " "))


def normalize_category(c: Column | str) -> Column:
    """Trim white space, then lowercase; inner spaces and punctuation stay."""
    return F.lower(strip_white_space(c))


def first_description(c: Column | str) -> Column:
    """First element of a description list, or 'No description' when the list is null, empty
    or starts with null. The element is returned unchanged, even if empty."""
    return F.coalesce(F.get(_col(c), 0), F.lit(NO_DESCRIPTION))
