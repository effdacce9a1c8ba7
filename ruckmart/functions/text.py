"""String expressions for club and player names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ruckmart.runtime import register_module_by_value

register_module_by_value(__name__)


def short_name(name: Column) -> Column:
    """Return the text before the first space, or the whole name if it has no space."""
    return F.substring_index(name, " ", 1)


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name, preserving accents."""
    return F.lower(F.trim(name))


def normalize_unicode(text: Column, form: str) -> Column:
    """Convert text to a Unicode normalization form such as NFC.

    Spark has no built-in for this, so it runs as a pandas UDF: apply it to aggregated rows, not to a raw table.
    """

    @F.pandas_udf(StringType())
    def normalize(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize(form)

    return normalize(text)
