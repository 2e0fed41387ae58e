"""A folded form of names, for reporting spelling variants.

Loads compare names byte-exact and keep every spelling as its own member.
The folded form serves reports only: Unicode NFC, surrounding spaces
trimmed, then lower case. Spark has no built-in Unicode normalization, so NFC
is the one Arrow-batched pandas step; trimming and lower case are built-in.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC of each name; null stays null."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def folded_name(name: Column | str) -> Column:
    """NFC, spaces trimmed at both ends, lower case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(nfc(c)))
