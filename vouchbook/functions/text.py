"""String expressions for codes, names and free text."""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, translate, trim, when

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Unlike ``lower``, this leaves non-ASCII characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def loose_form(text: Column) -> Column:
    """Normalise text for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(trim(text))


def recode(
    code: Column, labels: Mapping[str, str], ignore_case: bool = False
) -> Column:
    """Map codes to their labels; unmapped values and nulls pass through unchanged."""
    lookup_key = ascii_lower(code) if ignore_case else code
    case_expr = None
    for key, label in labels.items():
        matches = lookup_key == (key.translate(_ASCII_LOWER) if ignore_case else key)
        case_expr = (
            when(matches, label)
            if case_expr is None
            else case_expr.when(matches, label)
        )
    return code if case_expr is None else case_expr.otherwise(code)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as an exact substring; false for null."""
    has_keyword = reduce(
        operator.or_, (text.contains(word) for word in keywords), lit(False)
    )
    return text.isNotNull() & has_keyword


def remove_words(text: Column, words: Iterable[str]) -> Column:
    """Remove every occurrence of the given words from the text."""
    return regexp_replace(text, "|".join(map(re.escape, words)), "")


def phone_digits(phone: Column) -> Column:
    """Extract the ASCII digits of a phone number; return null for placeholders such as ``000``."""
    return when(phone.rlike("[1-9]"), regexp_replace(phone, "[^0-9]+", ""))
