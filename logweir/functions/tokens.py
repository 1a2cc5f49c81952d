"""Tokenization and term matching for full-text search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens include dots so that IP addresses and dotted user names are not split.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_.]+"


def tokens(text: Column) -> Column:
    """Lowercase text and split it into tokens of letters, digits, ``_`` and ``.``, in input order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def count_term(token_array: Column, term: Column) -> Column:
    """Count the occurrences of a term in an array of tokens."""
    return F.size(token_array) - F.size(F.array_remove(token_array, term))


def find_phrase_positions(token_array: Column, phrase: Column) -> Column:
    """Return the 1-based start positions of the token sequence ``phrase`` in ``token_array``."""
    start_positions = F.transform(
        token_array,
        lambda token, i: F.when(
            (token == F.get(phrase, 0))
            & (F.slice(token_array, i + 1, F.size(phrase)) == phrase),
            i + 1,
        ),
    )
    return F.array_compact(start_positions)
