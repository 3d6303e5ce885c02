"""Name cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner spacing, case and accents."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (trim_space(col) == F.lit(""))


def _strip_marks(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(T.StringType())
def strip_accents(names: pd.Series) -> pd.Series:
    """Canonical decomposition with combining marks dropped, one Arrow batch at a time.

    Spark has no Unicode normalisation function, so this is the one step of name matching that
    runs in Python; everything around it stays in Spark expressions.
    """
    return names.map(_strip_marks, na_action="ignore")


# Name suffix words dropped by the normal form when they end the name.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")


def normal_name(c: Column | str) -> Column:
    """Normal form used to recover near-miss name matches.

    Accents are removed, the text is lower cased, periods, apostrophes and right single quotes
    are removed, hyphens become spaces, white space is collapsed and trimmed, and a trailing
    suffix word (jr, sr, ii, iii, iv) is dropped.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = F.lower(strip_accents(col))
    s = F.regexp_replace(s, "[.'’]", "")
    s = F.regexp_replace(s, "-", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    s = F.regexp_replace(s, r"\s+(" + "|".join(NAME_SUFFIXES) + r")$", "")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def shortened(c: Column, letters: int) -> Column:
    """All texts that remain of ``c`` when up to ``letters`` characters are left out, once each.

    Texts that are ``letters`` edits apart or fewer have one of these in common."""
    out = F.array(c)
    for _ in range(letters):
        less = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        out = F.array_distinct(F.concat(out, F.flatten(F.transform(out, less))))
    return out
