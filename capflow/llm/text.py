"""Column expressions for words and lines, shared by the corpus operators.

A word is a run of characters other than ASCII white space; a line ends at a
newline. Only A-Z change case, so every other script keeps its spelling.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def lines(text: Column) -> Column:
    """The lines of a text; a null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without surrounding white space, in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def window_hashes(hashes: Column, size: int) -> Column:
    """A hash for each window of `size` neighbours in an array column of word hashes.

    Pass a column of the DataFrame, not an expression: it is read once for
    each place of each window. Shorter arrays have no window.
    """
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))))
