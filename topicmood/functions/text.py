"""Column expressions for cleaning and tokenizing messages and their annotations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a mention, a link, or words of ASCII letters, scanning from left to right.
# Only words are captured; unmatched text is punctuation, digits or other scripts.
# A single match consumes consecutive words, up to the next one that could start a link.
# An alphanumeric run is checked for a link only once, at its first letter. Later words in the run
# are matched together with their preceding digits, which keeps the scan linear.
MENTION_LINK_OR_WORDS = (
    r"@[A-Za-z]++[0-9_]*+"
    r"|[A-Za-z]\w*+://\S+"
    r"|(?:[0-9_](?<=[A-Za-z].)[0-9_]*+)?([A-Za-z]++(?: [A-Za-z]++(?![\w:]))*+)"
)


def clean(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, removing mentions and links.

    Null is treated as an empty string.
    """
    matches = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(MENTION_LINK_OR_WORDS), 1
    )
    return F.lower(F.array_join(F.array_remove(matches, ""), " "))


def clean_categories(categories: Column) -> Column:
    """Normalize taxonomy paths such as `/a/b;/c, d` to words. Semicolons and commas are deleted."""
    return clean(_replace(F.lower(categories), {"/": " ", ";": "", ",": ""}))


def clean_concepts(concepts: Column) -> Column:
    """Normalize semicolon-separated concept phrases to words."""
    return clean(_replace(F.lower(concepts), {";": " "}))


def words(cleaned: Column) -> Column:
    """Split a cleaned string into words. An empty string yields an empty array."""
    return F.array_remove(F.split(cleaned, " "), "")


def pieces(cleaned: Column) -> Column:
    """Tokenize a cleaned string the same way as MLlib's `Tokenizer`.

    Trailing empty tokens are dropped, a leading one is kept, and an empty string yields one empty
    token. The empty token therefore marks a message with no words, which models can use as a feature.
    """
    return F.when(cleaned == " ", F.array()).otherwise(F.split(F.rtrim(cleaned), " "))


def is_stop_word(token: Column, stop_words: Sequence[str]) -> Column:
    """Check whether a lowercase token is in `stop_words`."""
    return token.isin(*stop_words) if stop_words else F.lit(False)


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    return F.filter(tokens, lambda token: ~is_stop_word(token, stop_words))


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
