"""Text cleaning and parsing for authors, bodies, titles and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for deleted accounts, and maximum post and comment body lengths in code points.
DELETED_AUTHOR = "[deleted]"
SELFTEXT_LENGTH = 2000
BODY_LENGTH = 1000

NO_HOST = "(none)"

# Consumes each whole token of letters, numbers and underscores, but captures only valid words.
_WORD_PATTERN = r"([a-z]{3,}+)(?: |(?![\p{L}\p{N}_]))|[\p{L}\p{N}_]++ ?"
# Characters listed individually compile to a bit set, which matches much faster than ranges.
_TITLE_NOISE_PATTERN = r"[^abcdefghijklmnopqrstuvwxyz0123456789_ \t\n\x0B\f\r]+"
_HOST_PATTERN = r"(?i)^https?://(?:[^/?#]*@)?([^/?#:]*)"


def default_author(author: Column) -> Column:
    """Return the author name, defaulting to ``[deleted]`` if it is null or empty."""
    return F.when(author != "", author).otherwise(DELETED_AUTHOR)


def named_author(author: Column) -> Column:
    """Return the author name, or null if it is empty or ``[deleted]``."""
    return F.when(~author.isin("", DELETED_AUTHOR), author)


def truncate_text(text: Column, length: int) -> Column:
    """Truncate to ``length`` code points, treating null as an empty string."""
    return F.substring(F.coalesce(text, F.lit("")), 1, length)


def clean_title(title: Column) -> Column:
    """Lowercase the title and keep only ASCII letters, digits, underscores and whitespace."""
    return F.regexp_replace(F.lower(title), _TITLE_NOISE_PATTERN, "")


def words(text: Column) -> Column:
    """Tokenize into lowercase words of three or more letters a-z, keeping order and duplicates.

    Tokens that contain a digit, an underscore or a letter outside a-z are dropped, so
    ``spark3`` and words with accented letters produce no output.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 1
    )
    return F.array_remove(tokens, "")


def link_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info, port or ``www.``; default to ``(none)``."""
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), r"^www\.", ""
    )
    return F.coalesce(F.nullif(host, F.lit("")), F.lit(NO_HOST))


def digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle instead of long text when only testing equality."""
    return F.unhex(F.sha2(text, 256))
