"""Text rules for city and sport spellings."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's functions inside the task instead of importing it on
# the workers, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(T.StringType())
def _normalize(values: pd.Series) -> pd.Series:
    return values.map(_normal)


def normalize_location(col: Column) -> Column:
    """A spelling in Unicode NFC, surrounding white space removed, lower-cased.

    Spark SQL has no Unicode normalisation, so this is an Arrow-batched UDF;
    apply it to distinct values rather than to every row.
    """
    return _normalize(col)
