"""Words of a text: runs of anything but ASCII white space."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words; null has none."""
    return pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype="int64")
