"""Column expressions for words, shared by the operators that run on Spark's own functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII but letters and digits, once capitals are gone.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pieces_of(text: Column | str) -> Column:
    """The words of a text in order, with A to Z in lower case.

    A text that starts or ends between words has an empty first or last piece; a null text is one empty piece.
    """
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN, -1)


def count_words(pieces: Column) -> Column:
    """How many pieces are words."""
    last = F.when((F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0)
    return F.size(pieces) - F.when(pieces[0] == "", 1).otherwise(0) - last
