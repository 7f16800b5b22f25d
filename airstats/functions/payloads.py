"""Strict parsing of JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_fields(
    payload: Column, names: Sequence[str], typed: Sequence[str] = ()
) -> Column:
    """Parse the named fields as strings. Return null unless the payload is exactly one complete JSON object.

    Fields in ``typed`` are parsed as variants, which distinguish strings from numbers.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the payload is
    wrapped in an array whose second element is a sentinel derived from the payload's hash. The sentinel
    is parsed at that position only if the payload is not truncated and has no trailing content.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit('{"parts":['), payload, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    fields_ddl = ", ".join(
        f"`{name}` {'variant' if name in typed else 'string'}"
        for name in (*names, *typed, "_seal")
    )
    parsed = F.from_json(
        wrapped,
        f"parts array<struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        is_valid = envelope["fault"].isNull() & (
            F.get(envelope["parts"], 1)["_seal"] == sentinel
        )
        return F.when(is_valid, F.get(envelope["parts"], 0))

    # Bind the result to a lambda argument so its three uses share one parse, which the optimizer would duplicate.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def extract_json_string(field: Column) -> Column:
    """Return the value of a variant field if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
