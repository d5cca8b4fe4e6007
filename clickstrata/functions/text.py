"""String helpers. Case conversion is ASCII-only, and only U+0020 counts as whitespace."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def quoted(name: str) -> str:
    """Quote a column, view or schema name so Spark treats any dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
