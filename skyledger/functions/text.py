"""Place name normalization for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim

from skyledger.functions import ColumnOrName


def _strip_accents(names: pd.Series) -> pd.Series:
    def strip(name: str) -> str:
        return "".join(
            char
            for char in unicodedata.normalize("NFKD", name)
            if unicodedata.category(char) != "Mn"
        )

    return names.map(strip, na_action="ignore")


def match_name(name: ColumnOrName) -> Column:
    """Normalize a name for matching: apply NFKD, strip accents, lowercase, and collapse and trim whitespace.

    Spark has no Unicode normalization, so that step is a pandas UDF. Apply this to distinct names, not hourly rows.
    """
    unaccented = pandas_udf(_strip_accents, "string")(name)
    return trim(regexp_replace(lower(unaccented), r"\p{IsWhite_Space}+", " "))
