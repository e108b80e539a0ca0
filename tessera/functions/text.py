"""Tokenizers and text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the whitespace tokenizer: space, tab, newline, carriage return, form feed.
# A vertical tab is deliberately not one of them.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# Characters the relational import drops from text: newline, carriage return, \x01.
DELIMITER_CHARS = "[\n\r\u0001]"


def tokenize_whitespace(line: Column) -> Column:
    """Maximal runs of non-separator characters, in line order; never an empty token."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN), 0)


def tokenize_space(line: Column) -> Column:
    """Split at every single space, keeping leading and inner empty tokens and dropping trailing
    ones: ``"a  b "`` gives ``[a, "", b]``, ``""`` gives ``[""]``, all spaces give ``[]``."""
    stripped = F.rtrim(line)
    return (F.when((F.length(line) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def drop_delimiters(text: Column) -> Column:
    """Remove newline, carriage return and \\x01; nulls stay null."""
    return F.regexp_replace(text, DELIMITER_CHARS, "")
