"""Validation and normalization of carrier names, postal codes and statuses."""

from string import digits

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lpad,
    ltrim,
    nullif,
    octet_length,
    pandas_udf,
    regexp_extract,
    trim,
)

from cellgauge.schema import NULL_MARKER


def has_value(text: Column) -> Column:
    """Return true unless the text is null, empty or the null marker. Spaces count as a value."""
    return text.isNotNull() & ~text.isin("", NULL_MARKER)


def is_missing(text: Column) -> Column:
    """Return true if the text is null, empty, only spaces or the null marker."""
    return text.isNull() | (trim(text) == "") | (text == NULL_MARKER)


def is_postal_code(text: Column) -> Column:
    """Return true if the text is exactly five ASCII digits. Null evaluates to false."""
    return (
        text.isNotNull() & (octet_length(text) == 5) & (ltrim(text, lit(digits)) == "")
    )


def mended_postal_code(text: Column) -> Column:
    """Return a five-digit postal code (leading zero restored, ``.0`` removed), or null if invalid."""
    code = regexp_extract(text, r"\A *([0-9]{4,5})(?:\.0)? *\z", 1)
    return lpad(nullif(code, lit("")), 5, "0")


def is_disconnected(status: Column) -> Column:
    """True for the status Disconnected, ignoring ASCII case and outer spaces."""
    return status.rlike(r"(?i)\A *+disconnected *+\z")


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name, then apply Unicode NFC normalization.

    Spark cannot normalize Unicode, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.astype("string").str.lower().str.normalize("NFC")

    return normalize_udf(trim(name))
