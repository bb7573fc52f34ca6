"""Text normalisation for matching names spelled in different ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def fold(col: Column) -> Column:
    """Compatibility-decompose, drop combining marks, lower-case, collapse white space.

    'Ñuñoa ', 'NUNOA' and 'nunoa' all fold to 'nunoa'. Spark has no Unicode
    decomposition function, so this is an Arrow-batched pandas UDF; callers apply it to
    distinct values only.
    """
    return _fold_series(col)
