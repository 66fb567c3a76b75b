"""Column expressions over text changes and key names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of a key or text value: maximal runs of two or more Unicode word characters.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of one literal character in ``text`` (NULL stays NULL)."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def tokens(value: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased tokens of a value, as an array (empty for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(value), F.lit(pattern), 0), F.array().cast("array<string>"))


def trimmed_length(text_sql: str, side: str, ch: str = "q") -> Column:
    """Length of ``text`` after trimming ``ch`` from one side (LEADING, TRAILING or BOTH)."""
    return F.expr(f"length(trim({side} '{ch}' FROM {text_sql}))")


def trailing_chain_parity(text: Column) -> Column:
    """1 if the text ends in an odd number of `` q`` pairs (a pending `` q`` match), else 0."""
    chain = F.regexp_extract(text, r"(?: q)+\z", 0)
    parity = ((F.length(chain) / 2).cast("long") % 2).cast("long")
    return F.when(text.endswith(" q"), parity).when(text.isNotNull(), F.lit(0).cast("long"))
