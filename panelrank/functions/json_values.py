"""Strict JSON parsing in which an invalid field does not affect the other fields.

Declare leaf fields as ``string`` and read them with :func:`json_text`, :func:`json_number` or
:func:`json_field`. Spark accepts any JSON value for such a field, even an object with duplicate keys,
but does not distinguish 12 from "12". Every JSON string, key or value, is therefore prefixed with a
marker before parsing.
"""

import re

from panelrank.functions.scalars import finite_or_null, quoted, text

_MARKER = "_"
# Captures a string after its opening quote. The closing quote is optional to handle truncated input.
_REST_OF_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def json_object(document: str, fields: str) -> str:
    """Parse ``fields`` (``name: type``) into a struct; null unless the document is exactly one valid object.

    Spark's parser stops after the first value and returns partial results for truncated input. The
    document is therefore wrapped in an array and followed by a sentinel, which the parser only reaches
    if the document is well-formed. The envelope's keys have no marker, so the document cannot spoof
    them. Unquoted NaN and Infinity are accepted as numbers.
    """
    marked_document = (
        f"""regexp_replace({document}, {text(_REST_OF_STRING)}, '"{_MARKER}$1')"""
    )
    envelope = f"""concat('{{"items":[', {marked_document}, ',{{"closed":true}}]}}')"""
    marked_fields = re.sub(r"(\w+):", rf"{_MARKER}\1:", fields)
    schema = text(
        f"items array<struct<{marked_fields}, closed: boolean>>, error string"
    )
    options = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'error')"
    parsed = f"array(from_json({envelope}, {schema}, {options}))"
    valid = f"get(filter({parsed}, p -> p.error IS NULL AND size(p.items) = 2 AND get(p.items, 1).closed), 0)"
    return f"cast(get({valid}.items, 0) AS struct<{fields}, closed: boolean>)"


def json_field(value: str, key: str) -> str:
    """Look up a case-sensitive key in a leaf field; null if the key is missing or the field is not an object."""
    name = quoted(_MARKER + key)
    return f"from_json(if(startswith({value}, '{{'), {value}, NULL), {text(f'{name} string')}).{name}"


def json_text(value: str) -> str:
    """Return the decoded string in a leaf field, or null if it holds anything else."""
    return f"if(startswith({value}, '{_MARKER}'), substr({value}, 2), NULL)"


def json_number(value: str) -> str:
    """Return the finite number in a leaf field, or null if it holds anything else."""
    return finite_or_null(f"try_cast({value} AS double)")
