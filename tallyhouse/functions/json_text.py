"""Strict JSON parsing.

``from_json`` returns partial results for truncated documents, accepts single quotes and converts
decimals through a double. Parsing to a variant avoids these problems and distinguishes quoted
numbers from unquoted ones.
"""

import json
import secrets
from collections.abc import Iterable, Sequence

from tallyhouse.functions.expressions import identifier, literal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Randomly generated per process so that it does not collide with input data.
_NUMBER_MARKER = secrets.token_hex(8)

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def parse_json(text: str, data_type: str = "variant") -> str:
    """Parse JSON ``text`` as ``data_type``. Invalid JSON and fields that cannot be cast become null.

    Spark's parser ignores anything after the first value. To reject trailing content, the text is wrapped in an
    array with a marker appended, and is accepted only if the marker is parsed as the second element.
    """
    wrapped = f"""try_parse_json(concat('[', {text}, ',"{_NUMBER_MARKER}"]'))"""
    is_single_value = f"try_variant_get(wrapped, '$[1]', 'string') = '{_NUMBER_MARKER}'"
    value = f"try_variant_get(wrapped, '$[0]', {literal(data_type)})"
    return f"transform(array({wrapped}), wrapped -> IF({is_single_value}, {value}, NULL))[0]"


def parse_string_objects(text: str, keys: Sequence[str]) -> str:
    """Parse a JSON array of objects like ``parse_json``, for callers that only need string values under ``keys``.

    Well-formed arrays use a strict ``from_json``, which is much faster than variant parsing but may format
    numbers and nested values differently. All other input falls back to ``parse_json``.
    """
    array_type = f"array<{string_struct_type(keys)}>"
    prefix = f'{{"{_NUMBER_MARKER}":['
    suffix = f",{json.dumps([{keys[0]: _NUMBER_MARKER}])}]}}"
    schema = (
        f"struct<{identifier(_NUMBER_MARKER)}: array<{array_type}>, corrupt: string>"
    )
    wrapped = f"from_json(concat({literal(prefix)}, {text}, {literal(suffix)}), {literal(schema)}, {_STRICT_OPTIONS})"
    value, marker = (
        f"get(read.{identifier(_NUMBER_MARKER)}, {position})" for position in (0, 1)
    )
    is_well_formed = f"read.corrupt IS NULL AND get({marker}, 0).{identifier(keys[0])} = '{_NUMBER_MARKER}'"
    return f"transform(array({wrapped}), read -> IF({is_well_formed}, {value}, {parse_json(text, array_type)}))[0]"


def string_struct_type(keys: Iterable[str], **nested_types: str) -> str:
    """Build a struct DDL type with a string field for each of ``keys``, plus the fields in ``nested_types``."""
    field_types = {**dict.fromkeys(keys, "string"), **nested_types}
    return f"struct<{', '.join(f'{identifier(key)}: {data_type}' for key, data_type in field_types.items())}>"


def get_field(variant: str, key: str, data_type: str = "string") -> str:
    """Extract ``key`` from a variant object. The key is not escaped; nested values read as strings return JSON."""
    return f"try_variant_get({variant}, {literal('$.' + key)}, {literal(data_type)})"


def get_field_if_type(variant: str, key: str, expected_type: str) -> str:
    """Extract ``key`` if its JSON type is ``expected_type`` (string or boolean), otherwise return null."""
    actual_type = f"schema_of_variant({get_field(variant, key, 'variant')})"
    return f"IF({actual_type} = {literal(expected_type.upper())}, {get_field(variant, key, expected_type)}, NULL)"


def is_object(variant: str) -> str:
    """Check whether a variant is a JSON object, the only type that can be cast to a struct."""
    return f"(try_variant_get({variant}, '$', 'struct<_: string>') IS NOT NULL)"


def bare_nan_to_null(text: str) -> str:
    """Replace every unquoted NaN in JSON ``text`` with null."""
    return rf"""regexp_replace({text}, r'\G((?:[^"N]++|{_STRING})*+)NaN', '$1null')"""


def quote_numbers(text: str, keys: Iterable[str]) -> str:
    """Wrap unquoted JSON numbers under ``keys`` in marker-delimited strings so that 10.50 is not read as 10.5."""
    entry_pattern = rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER})(?=\s*[,}}])'
    return f"""regexp_replace({text}, r'{entry_pattern}', '$1"<{_NUMBER_MARKER}$2>{_NUMBER_MARKER}"')"""


def restore_numbers(value: str) -> str:
    """Undo ``quote_numbers`` in a parsed value, restoring the original text of all numbers, including nested ones."""
    return f"""IF(contains({value}, '{_NUMBER_MARKER}'), regexp_replace({value}, '"?<{_NUMBER_MARKER}|>{_NUMBER_MARKER}"?', ''), {value})"""


def first_entry(text: str) -> tuple[str, str]:
    """Return the first key and value of a JSON object as written, or nulls if there is no such entry.

    The text is parsed as a map because variants sort keys and normalise numbers.
    """
    valid_json = f"IF({parse_json(text)} IS NULL, NULL, {text})"
    entry = f"get(map_entries(from_json({valid_json}, 'map<string, string>')), 0)"
    raw_number = rf"regexp_extract({text}, r'^\s*\{{\s*{_STRING}\s*:\s*({_NUMBER})', 1)"
    value = (
        f"IF({entry} IS NULL, NULL, coalesce(nullif({raw_number}, ''), {entry}.value))"
    )
    return f"{entry}.key", value
