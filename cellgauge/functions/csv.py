"""Column expressions for splitting a CSV line into fields.

Spark's ``from_csv`` needs the field count in advance and returns null for both missing trailing
fields and empty fields. Log files have varying columns and the jobs must distinguish those two
cases, so lines are first split into raw fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]++)?+|[^,]*+)"?+'


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, dropping closing quotes (optional at the end of the line)."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def get_raw_field_variants(text: str) -> list[str]:
    """Return the unquoted and quoted raw field representations of a string."""
    return [text, '"' + text.replace('"', '""')]


def unquote(field: Column) -> Column:
    """If a raw field is quoted, strip its opening quote and unescape doubled quotes."""
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
