"""Column expressions on text that stay inside Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and nothing else.

    Texts of ASCII characters alone take Spark's fast ``lower``; the others are translated
    letter by letter, so ``É`` stays as it is.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def hash128(value: Column) -> Column:
    """Two independent 64-bit hashes of a column as one comparable struct."""
    return F.struct(F.xxhash64(value).alias("hi"), F.xxhash64(F.lit(7), value).alias("lo"))


def word_shingles(text: Column, words: int = 5) -> Column:
    """Hashes of every run of ``words`` words, in text order, repeats included.

    Words are runs of letters and digits in lower case, so case, punctuation and spacing do
    not matter. A shorter text has one shingle, its whole word sequence; a text without
    words has none.
    """
    tokens = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def of(w: Column) -> Column:
        last = F.greatest(F.size(w) - F.lit(words), F.lit(0))
        runs = F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(words)]))
        return F.when(F.size(w) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    # The one-element outer array binds the word list once; without it the optimizer may
    # split the text again for every shingle.
    return F.get(F.transform(F.array(tokens), of), F.lit(0))
