"""JSON payload serialization and strict parsing that never raises on malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from cellgauge.functions.columns import columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = "_seal"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_STRING_BODY = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+'
_EMPTY_MEMBER = rf'"{_STRING_BODY}"\s*+:\s*+(?:null|""|\[\s*+\]|\{{\s*+\}})\s*+,?+\s*+'


def encode_fields(names: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object of strings, preserving nulls."""
    fields = [
        value.cast("string").alias(name) for name, value in zip(names, columns(names))
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_payload(payload: Column, schema: StructType | MapType) -> Column:
    """Parse a payload with ``schema``. Use :func:`extract_parsed_object` to unwrap the result.

    ``from_json`` ignores content after the first value. To detect it, the payload is wrapped in an
    array between two sentinel objects. They contain the payload's hash, so it cannot forge them.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])
    envelope_schema = (
        StructType().add("items", ArrayType(schema)).add("corrupt", StringType())
    )
    sentinel = [lit(f'{{"{_SENTINEL_FIELD}":"'), md5(payload), lit('"}')]
    items = [*sentinel, lit(","), payload, lit(","), *sentinel]
    return from_json(
        concat(lit('{"items":['), *items, lit("]}")),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )


def extract_parsed_object(
    parsed: Column, payload: Column, schema: StructType | MapType
) -> Column:
    """Unwrap a :func:`parse_payload` result, returning null unless it is exactly one valid object."""
    start_sentinel, record, end_sentinel = (
        get(parsed["items"], index) for index in range(3)
    )
    sentinels_match = (
        start_sentinel[_SENTINEL_FIELD] == end_sentinel[_SENTINEL_FIELD]
    ) & (end_sentinel[_SENTINEL_FIELD] == md5(payload))
    if isinstance(schema, StructType):
        record = record.dropFields(_SENTINEL_FIELD)
    return when(parsed["corrupt"].isNull() & sentinels_match, record)


def is_empty_object(payload: Column) -> Column:
    """Check whether a valid JSON object holds only nulls and empty strings, arrays or objects."""
    return payload.rlike(rf"\A\s*+\{{\s*+(?:{_EMPTY_MEMBER})*+\}}")


def blank_strings(payload: Column) -> Column:
    """Replace string values with empty strings without changing the payload's JSON validity."""
    prefix_pattern = rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+")'
    return regexp_replace(payload, rf'{prefix_pattern}{_STRING_BODY}"', '$1"')
