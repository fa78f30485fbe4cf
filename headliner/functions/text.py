"""Text expressions: Unicode-aware stripping and whitespace tokenization.

Spark's ``trim`` removes only spaces, so stripping and splitting use one
character class that matches what Python's ``str.split()`` treats as white
space: the ASCII controls 0x09-0x0D and 0x1C-0x1F, NEL (0x85) and every
Unicode separator (category Z).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters, as a regex class body (Java and RE2 syntax alike).
WHITESPACE_CLASS = r"\x09-\x0d\x1c-\x1f\x85\p{Z}"
# One token: a maximal run of non-white-space characters.
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
# Leading or trailing white space of a whole string.
EDGE_WHITESPACE_PATTERN = rf"\A[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col, EDGE_WHITESPACE_PATTERN, "")


def split_whitespace(col: Column) -> Column:
    """Split on runs of Unicode white space; empty text gives [], null gives null."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def lower_each(col: Column) -> Column:
    """Lower-case each character by itself; a final capital sigma would else take another form."""
    return F.lower(F.translate(col, "\u03a3", "\u03c3"))


def lower_tokens(col: Column) -> Column:
    """Lower-case (per character) and split on white space; null gives []."""
    return F.coalesce(split_whitespace(lower_each(col)), F.array().cast("array<string>"))


def search_text(title: Column, abstract: Column) -> Column:
    """Stripped title, a space, stripped abstract, stripped again; nulls count as ''."""
    return strip(F.concat(strip(F.coalesce(title, F.lit(""))), F.lit(" "),
                          strip(F.coalesce(abstract, F.lit("")))))
