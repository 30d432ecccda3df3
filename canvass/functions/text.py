"""Normalization of manually entered text. Ids themselves are always compared exactly."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the letters A to Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_id(text: Column | str) -> Column:
    """Remove all Unicode whitespace, including no-break spaces, and lowercase ASCII letters."""
    return ascii_lower(F.regexp_replace(text, r"\p{IsWhite_Space}+", ""))


def normalize_title(text: Column | str) -> Column:
    """Lowercase and trim a title, collapsing repeated whitespace to single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def mailbox(text: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(text))


def mailboxes(text: Column | str) -> Column:
    """Split a comma- or semicolon-separated list into distinct, normalized email addresses."""
    return F.array_remove(
        F.array_distinct(F.transform(F.split(text, "[,;]"), mailbox)), ""
    )
