"""Column expressions for cleaning, tokenizing, splitting lines and slugging titles.

Everything here except the Unicode decomposition in :func:`slug` is a built-in
Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every code point outside this class becomes one space when cleaning.
CLEAN_KEEP = "A-Za-z0-9\\n."
# What survives cleaning and separates tokens: space and newline.
TOKEN_SEPARATORS = "[ \\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text, ascii_only: bool = True) -> Column:
    """Replace each code point other than an ASCII letter, digit, newline or period by a space.

    With ``ascii_only=False`` the letters, marks and decimal digits of every script stay.

    Java regular expressions match supplementary characters as one code point,
    so the length in code points is unchanged.
    """
    keep = CLEAN_KEEP if ascii_only else r"\p{L}\p{M}\p{Nd}\n."
    # a space stays a space; most texts are much faster to clean when none has to be replaced
    return F.regexp_replace(_col(text), f"[^{keep} ]", " ")


def tokens(text, keep_empty: bool = False, ascii_only: bool = True) -> Column:
    """Lower-case word tokens of ``text`` as training sees them.

    By default the text is cleaned, lowercased, split at whitespace and empty
    strings are dropped. With ``keep_empty`` the split is at every single
    separator, keeping empty strings at the start and between separators but
    not trailing ones, as Spark ML's ``Tokenizer`` does: an empty text gives
    ``[""]`` and a text of separators only gives ``[]``.
    """
    cleaned = F.lower(clean_text(F.coalesce(_col(text), F.lit("")), ascii_only))
    if not keep_empty:
        return F.array_remove(F.split(cleaned, TOKEN_SEPARATORS + "+"), "")
    stripped = F.regexp_replace(cleaned, TOKEN_SEPARATORS + "+\\z", "")
    return (
        F.when(cleaned == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, TOKEN_SEPARATORS))
    )


def split_lines(text) -> Column:
    """Split at CRLF, a lone CR or a lone LF, keeping every piece, empty ones included."""
    return F.split(F.coalesce(_col(text), F.lit("")), "\\r\\n|\\r|\\n", -1)


@F.pandas_udf(StringType())
def nfkd_ascii(values: pd.Series) -> pd.Series:
    """NFKD compatibility decomposition with non-ASCII characters dropped.

    Spark has no built-in Unicode normalisation, so this one step runs in
    Python on Arrow batches; the rest of the slug is JVM-side.
    """
    return values.map(
        lambda v: None
        if v is None
        else unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")
    )


def slug(title) -> Column:
    """Storage key of a title.

    NFKD, drop non-ASCII, delete all but ASCII letters, digits, underscore,
    whitespace and hyphen, trim whitespace, lowercase, and turn each run of
    whitespace and hyphens into one hyphen. The empty string is a valid key.
    """
    ascii_text = nfkd_ascii(_col(title))
    kept = F.regexp_replace(ascii_text, "[^A-Za-z0-9_\\s-]", "")
    trimmed = F.regexp_replace(kept, "^\\s+|\\s+\\z", "")
    return F.regexp_replace(F.lower(trimmed), "[-\\s]+", "-")
