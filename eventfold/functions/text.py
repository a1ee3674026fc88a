"""Text normalization for comparing to-do texts.

Spark has no Unicode NFKC normalization, so this one step runs as an
Arrow-batched pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalize_one(text):
    if text is None:
        return None
    folded = " ".join(unicodedata.normalize("NFKC", text).lower().split())
    return folded or None


@F.pandas_udf(T.StringType())
def _normalize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_normalize_one, na_action="ignore")


def normalize_text(text: Column) -> Column:
    """NFKC, lower case, trimmed, inner white space collapsed; blank gives null."""
    return _normalize_batch(text)
