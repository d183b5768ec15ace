"""String normalization and matching for email addresses, names and file names."""

import operator
import string
import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    contains,
    isnotnull,
    like,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    regexp_substr,
    substring_index,
    translate,
    trim,
    when,
)

from repotide.functions import ColumnOrName, as_column

# Lowercase accented Latin letters and their unaccented equivalents.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z; ``lower`` would make distinct non-ASCII addresses compare equal."""
    text = as_column(text)
    is_ascii = octet_length(text) == char_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def like_any(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Check whether text matches any LIKE pattern, ignoring ASCII case; false for null."""
    lowercased = ascii_lower(text)
    matches = [like(lowercased, ascii_lower(lit(pattern))) for pattern in patterns]
    return isnotnull(text) & reduce(operator.or_, matches, lit(False))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return when(trim(text) != "", as_column(text))


def normalize_letters(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents and non-letters; return null if no letters remain."""
    letters = regexp_replace(lower(text), r"\P{L}", "")
    return nullif(translate(letters, _ACCENTED_LETTERS, _UNACCENTED_LETTERS), lit(""))


def email_domain(email: ColumnOrName) -> Column:
    """Return the domain after the last ``@`` in ASCII lowercase, or null if there is none."""
    domain = nullif(substring_index(email, "@", -1), lit(""))
    return when(contains(email, lit("@")), ascii_lower(domain))


def first_matching_token(text: ColumnOrName, tokens: Sequence[str]) -> Column:
    """Return the first whole ASCII alphanumeric token that is in ``tokens``, lowercased."""
    pattern = f"(?i)(?<![a-z0-9])(?:{'|'.join(tokens)})(?![a-z0-9])"
    return lower(regexp_substr(text, lit(pattern)))
