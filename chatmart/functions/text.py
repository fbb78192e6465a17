"""Validation, markup parsing and tokenization of message text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# `<@ID>` and `<@ID|label>` mention a member; links and channels use angle brackets too.
_MENTION_PATTERN = r"<@([A-Z0-9]++)(?:\|[^<>]*+)?>"
_MARKUP_PATTERN = r"<[^<>]*+>"
_WORD_PATTERN = r"\p{L}+"


def is_storable(text_col: str = "text") -> Column:
    """Return whether a relational database can store the text: null, or valid UTF-8 without NUL characters."""
    return F.expr(
        f"{text_col} IS NULL OR (is_valid_utf8({text_col}) AND NOT contains({text_col}, chr(0)))"
    )


def extract_mentioned_ids(text_col: str = "text") -> Column:
    """Extract the mentioned member IDs in order, including duplicates."""
    return F.expr(f"regexp_extract_all({text_col}, r'{_MENTION_PATTERN}', 1)")


def _strip_markup(text_col: str) -> str:
    return f"IF(contains({text_col}, '<'), regexp_replace({text_col}, r'{_MARKUP_PATTERN}', ' '), {text_col})"


def _extract_words(text_col: str) -> str:
    return f"regexp_extract_all({text_col}, r'{_WORD_PATTERN}', 0)"


def words(text_col: str = "text") -> Column:
    """Strip markup and tokenize the text into sequences of Unicode letters, preserving case."""
    return F.expr(_extract_words(_strip_markup(text_col)))


def word_counts(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences (`uses`) of each lowercased `word`, grouped by `group_cols`.

    Splitting on spaces is much cheaper than matching letters, so space-delimited tokens are
    pre-aggregated and the word regex runs only on each group's distinct tokens.
    """
    return (
        messages.selectExpr(
            *group_cols, f"explode(split({_strip_markup('text')}, ' ')) AS piece"
        )
        .groupBy(*group_cols, "piece")
        .agg(F.expr("count(*) AS uses"))
        .selectExpr(*group_cols, "uses", f"explode({_extract_words('piece')}) AS word")
        .groupBy(*group_cols, F.expr("lower(word) AS word"))
        .agg(F.expr("sum(uses) AS uses"))
    )


def utf16_length(text_col: str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.expr(f"CAST(octet_length(encode({text_col}, 'UTF-16BE')) DIV 2 AS INT)")
