"""Text predicates and tokenisation: LIKE terms, Unicode-aware regex, words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits (categories L and N).
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Case folding over all of Unicode (u), case-insensitive (i), and only "\n"
# ends a line (d), so "." also matches a carriage return.
_REGEX_FLAGS = "(?iud)"


def contains_like(c: Column, term: str) -> Column:
    """``c LIKE '%term%'``: case-sensitive; ``%`` and ``_`` in the term stay wildcards.

    There is no escape character: a backslash stands for itself.
    """
    if term is None:
        raise ValueError("a search term is required")
    escaped = term.replace("\\", "\\\\")
    return c.like(f"%{escaped}%")


def regex_pattern(pattern: str) -> str:
    """The Java pattern for an unanchored, Unicode case-insensitive search."""
    if pattern is None or pattern == "":
        raise ValueError("a non-empty pattern is required")
    return _REGEX_FLAGS + pattern


def matches_regex(c: Column, pattern: str) -> Column:
    """True when ``c`` contains a match of ``pattern``, folding case over all of Unicode."""
    return c.rlike(regex_pattern(pattern))


def count_matches(c: Column, pattern: str) -> Column:
    """Number of non-overlapping matches of ``pattern`` in ``c``, scanning left to right."""
    return F.regexp_count(c, F.lit(regex_pattern(pattern)))


def words(c: Column) -> Column:
    """Array of the words of ``c`` in order (maximal runs of letters and digits)."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def lower_words(c: Column) -> Column:
    """Words of ``c`` after full Unicode lower-casing."""
    return words(F.lower(c))


# A handle is a run of Unicode letters, digits and underscores right after "@".
_MENTION = r"@([\p{L}\p{N}_]+)"


def mentioned_handles(c: Column) -> Column:
    """Array of the handles that ``c`` mentions, in order, without their ``@``."""
    return F.regexp_extract_all(c, F.lit(_MENTION), 1)


def mask_handles(c: Column) -> Column:
    """``c`` with every mentioned handle replaced by ``user``."""
    return F.regexp_replace(c, _MENTION, "@user")
