"""Text normalisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return ascii_lower(trim(text))
