"""Uniform missing values.

Exports and landed CSV files mark a missing cell in several ways. These helpers turn every
marker into a SQL null, so later steps only ever test ``isNull``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Text cells exactly equal to one of these tokens mean "missing" (match is case-sensitive and
# untrimmed): the empty string and the customary NA spellings of CSV readers.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def null_if_missing(c: Column, data_type: DataType) -> Column:
    """Return ``c`` with NaN (floating types) or an NA token (text) replaced by null."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    if isinstance(data_type, StringType):
        return F.when(~c.isin(*NA_TOKENS), c)
    return c
