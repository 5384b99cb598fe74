"""Text normalisation helpers that need Unicode normalisation, which Spark SQL
lacks. They run as Arrow-batched pandas UDFs and are applied to as few rows as
possible (distinct values, or only the rows that carry text)."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

def fold_name(name: str | None) -> str | None:
    """NFKD, drop combining marks, lower-case, trim and collapse blanks."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return re.sub(r"\s+", " ", stripped.lower()).strip()


def comment_terms(text: str | None) -> list[str] | None:
    """Terms of a comment: NFC, lower-case, maximal runs of letters, digits, ' and -."""
    if text is None:
        return None
    return re.findall(r"(?:[^\W_]|['\-])+", unicodedata.normalize("NFC", text).lower())


def _udfs():
    """The UDFs are built in a closure so they are shipped to executors by value;
    the executors need no copy of this package."""

    def fold_series(names: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        def one(name):
            if name is None:
                return None
            decomposed = ud.normalize("NFKD", name)
            stripped = "".join(ch for ch in decomposed if not ud.combining(ch))
            return re_.sub(r"\s+", " ", stripped.lower()).strip()

        return names.map(one)

    def terms_series(texts: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud
        pattern = re_.compile(r"(?:[^\W_]|['\-])+")

        def one(text):
            if text is None:
                return None
            return pattern.findall(ud.normalize("NFC", text).lower())

        return texts.map(one)

    return (F.pandas_udf(fold_series, T.StringType()),
            F.pandas_udf(terms_series, T.ArrayType(T.StringType())))


fold, terms = _udfs()
