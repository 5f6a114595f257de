"""Tokenization, term extraction and feature hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from avaluo.functions.columns import ColumnOrName, column
from avaluo.functions.draws import md5_word

# Accented Spanish vowels and their unaccented forms; ñ is a distinct letter and is preserved.
ACCENTED_VOWELS = "áéíóúü"
PLAIN_VOWELS = "aeiouu"


def tokenize(text: ColumnOrName) -> Column:
    """Extract runs of Unicode letters, numbers and underscores, preserving case; empty for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{N}_]+"), 0)


def is_number(token: ColumnOrName) -> Column:
    """Check whether the token has only numeric characters, such as ``3`` or ``²``."""
    return column(token).rlike(r"^\p{N}+\z")


def filter_tokens(tokens: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Remove numeric tokens and ``stop_words``, preserving order and duplicates."""
    stop_word_list = list(stop_words)
    return F.filter(
        tokens, lambda token: ~(token.isin(stop_word_list) | is_number(token))
    )


def fold_accents(text: ColumnOrName) -> Column:
    """Strip accents from lower-case Spanish vowels."""
    # ``translate`` would allocate a string per character; ``replace`` scans the bytes in place.
    for accented, plain in zip(ACCENTED_VOWELS, PLAIN_VOWELS):
        text = replace(text, lit(accented), lit(plain))
    return text


def flags_to_terms(flag_columns: Iterable[str]) -> Column:
    """Return the names of the boolean or 0/1 columns that are set in the row."""
    terms = [when(col(name).cast("boolean"), name) for name in flag_columns]
    return array_compact(array(*terms))


def category_terms(category_columns: Iterable[str], with_null: bool = False) -> Column:
    """Build ``column=value`` terms; a null gives the column name if ``with_null``, else no term."""
    terms = []
    for name in category_columns:
        term = concat(lit(f"{name}="), name)
        terms.append(coalesce(term, lit(name)) if with_null else term)
    return array_compact(array(*terms))


def signed_hash_buckets(terms: ColumnOrName, width: int) -> Column:
    """Hash each term to a bucket from 1 to ``width``, negated for half of the hash space.

    Opposite signs let collisions cancel on average (Weinberger et al., 2009).
    """
    hashes = transform(terms, lambda term: md5_word(term))
    return transform(
        hashes,
        lambda h: (when(h < 2**31, 1).otherwise(-1) * (h % width + 1)).cast("int"),
    )
