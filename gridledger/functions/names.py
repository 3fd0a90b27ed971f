"""Three progressively looser match keys for facility and station names.

==============================  ==========================  =====================  ===============
Name                            Key                         Canonical              Core
==============================  ==========================  =====================  ===============
``Mt. Alder Wind Farm``         ``mount alder wind farm``   same as key            ``mount alder``
``B&Q Pty Ltd - Solar``         ``b and q pty ltd solar``   ``b and q``            ``b and q``
``Solar Farm``                  ``solar farm``              same as key            empty
==============================  ==========================  =====================  ===============

All three are null for a null name and may be empty otherwise.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.functions.text import trim_and_lower
from gridledger.vocabulary import (
    FUEL_SUFFIX_WORDS,
    GENERIC_WORDS,
    LEGAL_WORDS,
    STATE_WORDS,
)

# Java lookbehind only steps by whole code points if the pattern contains a supplementary
# character, so include one literal letter from outside the Basic Multilingual Plane.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"
_SPACE = r"\p{IsWhite_Space}"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


# These patterns match a literal character first, so most positions fail before any lookbehind runs.
_MOUNT_PATTERN = rf"mt(?<!{_WORD_CHARACTER}mt)(?!{_WORD_CHARACTER})\.?"
_FUEL_SUFFIX_PATTERN = (
    rf"-(?<={_SPACE}-){_SPACE}++{_regex_alternation(FUEL_SUFFIX_WORDS)}[^\n]*+\z"
)
_LEGAL_INITIALS = "".join(sorted({word[0] for word in LEGAL_WORDS}))
_LEGAL_WORD_PATTERN = (
    f"(?<!{_WORD_CHARACTER}){_regex_alternation(LEGAL_WORDS)}(?!{_WORD_CHARACTER})"
)
_SUFFIX_OR_LEGAL_WORD_PATTERN = (
    f"(?=[-{_LEGAL_INITIALS}])(?:{_FUEL_SUFFIX_PATTERN}|{_LEGAL_WORD_PATTERN})"
)

# Matches any run of characters other than ASCII letters and digits, except a single space.
_SEPARATOR_PATTERN = r"\P{Alnum}(?:\P{Alnum}++|(?<! ))"


def _expand_abbreviations(lowercase_name: Column) -> Column:
    """Expand ``&`` and ``mt``. The regex is guarded by a substring check, as few names need it."""
    text = F.replace(lowercase_name, F.lit("&"), F.lit(" and "))
    return F.when(
        text.contains("mt"), F.regexp_replace(text, _MOUNT_PATTERN, "mount")
    ).otherwise(text)


def _normalize_separators(text: Column) -> Column:
    """Keep only ASCII alphanumeric tokens, separated by single spaces."""
    return F.trim(F.regexp_replace(text, _SEPARATOR_PATTERN, " "))


def _remove_words(tokens: ColumnOrName, words: Iterable[str]) -> Column:
    """Remove ``words`` from space-separated tokens, preserving order and duplicates in the rest."""
    padded = F.concat(F.lit(" "), tokens)
    return F.ltrim(
        F.regexp_replace(padded, f" {_regex_alternation(words)}(?![^ ])", "")
    )


def name_key(name: ColumnOrName) -> Column:
    """Normalize case, punctuation and abbreviations, keeping every word."""
    return _normalize_separators(_expand_abbreviations(F.lower(name)))


def name_canonical(name: ColumnOrName) -> Column:
    """Normalize like :func:`name_key` and remove fuel suffixes, states and legal entity terms."""
    stem = F.regexp_replace(
        _expand_abbreviations(trim_and_lower(name)), _SUFFIX_OR_LEGAL_WORD_PATTERN, ""
    )
    return _remove_words(_normalize_separators(stem), STATE_WORDS)


def extract_core_name(canonical: ColumnOrName) -> Column:
    """Remove generic words and legal entity terms from a canonical name."""
    return _remove_words(canonical, GENERIC_WORDS + LEGAL_WORDS)


@cache
def name_keys(name: str) -> tuple[Column, Column, Column]:
    """Derive ``<name>_key``, ``<name>_canonical`` and ``<name>_core`` from a name column."""
    canonical = name_canonical(name)
    return (
        name_key(name).alias(f"{name}_key"),
        canonical.alias(f"{name}_canonical"),
        extract_core_name(canonical).alias(f"{name}_core"),
    )
