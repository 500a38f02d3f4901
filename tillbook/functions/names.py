"""Normalise names for case- and accent-insensitive comparison."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def folded(name: Column | str) -> Column:
    """Normalise a name to NFD, strip combining marks and lowercase it.

    Spark has no Unicode decomposition, and its accent-insensitive collations also equate distinct
    letters that look similar, such as o and o-slash (U+00F8). This therefore uses a pandas UDF,
    so apply it to distinct names rather than to every transaction.
    """

    def normalise(text: str) -> str:
        nfd_text = unicodedata.normalize("NFD", text)
        return "".join(
            c for c in nfd_text if not unicodedata.category(c).startswith("M")
        ).lower()

    @pandas_udf("string")
    def fold_names(names: pd.Series) -> pd.Series:
        return names.map(normalise, na_action="ignore")

    return fold_names(name)
