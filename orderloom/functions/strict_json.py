"""Strict, lossless JSON parsing on top of `from_json`.

`from_json` is too lenient for external files. It stops after the first value and ignores trailing
content, which `parse_json_document` fixes. A string field also returns the same text for the
object `{}` and the string `"{}"`, and reformats 976000000.5 as 9.760000005E8, which `tag_values`
and `untag_value` fix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.nested import let

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    "maxStringLen": str(2**31 - 1),
}

# The type tags are unambiguous because no JSON value starts with either character.
_STRING_TAG, _NUMBER_TAG = "s", "#"

# Each pattern resumes where its last match ended (\G), so it never starts inside a string.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_UP_TO_STRING_VALUE_PATTERN = rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+)'
_UP_TO_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse `text` with `from_json`, disabling its non-standard JSON extensions."""
    return F.from_json(text, schema, _PARSER_OPTIONS)


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse `text` with `schema` and return the result in a single-element array.

    The result is null unless `text` is exactly one valid JSON value that fully conforms to
    `schema`. To force the parser to consume all input, the text is wrapped in an envelope between
    two sentinel keys. The keys are the text's own hash, so the input cannot forge them.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"sealed":{"'),
        sentinel,
        F.lit('":['),
        text,
        F.lit('],"'),
        sentinel,
        F.lit('":[]}}'),
    )

    def unwrap(parsed: Column) -> Column:
        payload = F.get(F.map_values(parsed.sealed), 0)
        is_valid = (F.map_keys(parsed.sealed) == F.array_repeat(sentinel, 2)) & (
            F.size(payload) == 1
        )
        return F.when(parsed.rejected.isNull() & is_valid, payload)

    return let(
        parse_json_strict(
            envelope, f"sealed map<string, array<{schema}>>, rejected string"
        ),
        unwrap,
    )


def may_be_reformatted_number(field: Column) -> Column:
    """Return whether a string field of untagged JSON may contain a number the parser reformatted.

    This covers fractional numbers, a zero that may have lost its sign, overflows and nested values.
    """
    is_fractional = field.contains(".") & field.rlike(r"\A[-\d]")
    is_overflow = field.endswith('Infinity"')
    return (
        is_fractional
        | (field == "0")
        | is_overflow
        | field.startswith("[")
        | field.startswith("{")
    )


def tag_values(text: Column) -> Column:
    """Encode strings and numbers as type-tagged strings so level-by-level parsing preserves them."""
    string_pattern = rf'{_UP_TO_STRING_VALUE_PATTERN}"({_STRING_TAIL_PATTERN})'
    tagged = F.regexp_replace(text, string_pattern, f'$1"{_STRING_TAG}$2')
    return F.regexp_replace(
        tagged, f"{_UP_TO_NUMBER_PATTERN}({_NUMBER_PATTERN})", f'$1"{_NUMBER_TAG}$2"'
    )


def untag_value(value: Column) -> Column:
    """Strip type tags from `value`, returning a string's content or any other value's JSON text."""
    tagged_pattern = (
        rf'(?:("){_STRING_TAG}({_STRING_TAIL_PATTERN})|"{_NUMBER_TAG}([^"]++)")'
    )
    untagged_json = F.regexp_replace(
        value, _UP_TO_STRING_VALUE_PATTERN + tagged_pattern, "$1$2$3$4"
    )
    is_scalar = value.startswith(_STRING_TAG) | value.startswith(_NUMBER_TAG)
    return F.when(is_scalar, F.substr(value, F.lit(2))).otherwise(untagged_json)
