"""Lossless, schemaless extraction of a JSON object's top-level fields, however deeply their values are nested.

`from_json` validates the input and unescapes keys and strings, but it ignores trailing content, keeps duplicate
keys, and normalizes other values (1.50 becomes 1.5). Most lines are flat objects that none of this affects, so they
take a fast path. For the rest, nested values are extracted by tracking bracket depth, and other values by regex.

The functions take and return SQL expressions so that catalog views can use them too. They return null unless the
input is exactly one JSON object. For duplicate keys, the last value is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring

from clickstrata.plans.barriers import let, with_computed_once

# Possible first characters of each non-null JSON type.
VALUE_KINDS = {
    "array": "[",
    "boolean": "tf",
    "number": "-0123456789",
    "object": "{",
    "string": '"',
}

_MAX_PARSER_LIMITS = ", ".join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
)
_OPTIONS = f"'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', {_MAX_PARSER_LIMITS}"

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_RUN_OR_BRACKET = rf'(?:{_STRING}|[^\[\]{{}}"]++)++|.'
_WHOLE_OBJECT = rf'\A{_SPACE}\{{(?:{_STRING}|[^{{}}"]++)*+\}}{_SPACE}\z'
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}({_STRING}|[\w.+\[\]-]++)"

# Numbers that round-trip through `from_json` unchanged.
_STABLE_NUMBER = r"0|-?[1-9][0-9]{0,6}(?:[0-9]*|\.0|\.[0-9]{0,5}[1-9])"
_FLAT_MEMBER = rf'"[^"]*+": ?(?:"[^"]*+"|{_STABLE_NUMBER}|true|false|null)'
_FLAT_OBJECT = rf"\A\{{(?:{_FLAT_MEMBER}(?:, ?|(?=\}}\z)))++\}}\z"


def _parse_json(text: str, schema: str = "map<string,string>") -> str:
    return f"from_json({text}, '{schema}', map({_OPTIONS}))"


def _is_flat(text: str) -> str:
    return rf"""(NOT contains({text}, r'\"') AND {text} RLIKE r'{_FLAT_OBJECT}')"""


def _starts_with_valid_object(text: str) -> str:
    """Validate the leading JSON object. No data fields are requested, so the parser skips values without recursion."""
    return f"from_json({text}, 'broken string', map({_OPTIONS}, 'columnNameOfCorruptRecord', 'broken')).broken IS NULL"


def _extract_nested_values(text: str) -> str:
    """Split valid JSON into its `nested` objects and arrays and the `outer` text, with placeholders [0], [1], ..."""
    state_schema = (
        "struct<depth int, done int, start int, outer string, nested array<string>>"
    )
    is_opening = "(run IN ('[', '{'))"
    is_closing = "(run IN (']', '}'))"
    return f"""aggregate(
        regexp_extract_all({text}, r'{_RUN_OR_BRACKET}', 0),
        CAST(struct(0, 0, 0, '', array()) AS {state_schema}),
        (was, run) -> named_struct(
            'depth', was.depth + int({is_opening}) - int({is_closing}),
            'done', was.done + length(run),
            'start', if(was.depth = 1, was.done, was.start),
            'outer', CASE WHEN was.depth = 2 AND {is_closing} THEN was.outer || '[' || size(was.nested) || ']'
                          WHEN was.depth + int({is_opening}) > 1 THEN was.outer
                          ELSE was.outer || run END,
            'nested', if(was.depth = 2 AND {is_closing},
                         was.nested || array(substr({text}, was.start + 1, was.done - was.start + 1)),
                         was.nested)))"""


def _with_outline(text: str, body: str) -> str:
    """Bind `outline` (the JSON with nested values split out) and `decoded` (its top-level fields) for use in `body`."""
    outline = (
        f"if({_starts_with_valid_object(text)}, {_extract_nested_values(text)}, NULL)"
    )
    decoded = f"if(outline.outer RLIKE r'{_WHOLE_OBJECT}', {_parse_json('outline.outer')}, NULL)"
    return let("outline", outline, let("decoded", decoded, body))


def _members(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_MEMBER}', 1)"


_RAW_VALUES_SQL = f"""transform(
    {_members("outline.outer")}, json -> if(startswith(json, '['), outline.nested[int(btrim(json, '[]'))], json))"""


def _are_distinct(names: str) -> str:
    return f"size(array_distinct({names})) = size({names})"


def _map_by_decoded_name(values: str) -> str:
    """Map the keys of `decoded` to `values`, keeping the last value for duplicate keys."""
    deduplicated_map = """map_from_entries(filter(
        zip_with(names, items, (name, item) -> struct(name, item)),
        (entry, place) -> array_position(reverse(names), names[place]) = size(names) - place))"""
    field_map = f"if({_are_distinct('names')}, map_from_arrays(names, items), {deduplicated_map})"
    return let("names", "map_keys(decoded)", let("items", values, field_map))


def field_names(text: str) -> str:
    """Return the distinct top-level field names."""
    return f"array_distinct(map_keys(if({_is_flat(text)}, {_parse_json(text)}, {_with_outline(text, 'decoded')})))"


def may_have_other_fields(text: str, known_names: str) -> str:
    """Cheaply check for fields outside the `known_names` array without reading values. True if inconclusive."""
    return f"coalesce(array_size(array_except(json_object_keys({text}), {known_names})), 1) > 0"


def raw_fields(text: str) -> str:
    """Return a map from each field name to its raw JSON value, exactly as it appears in the input."""
    flat_case = let("decoded", _parse_json(text), _map_by_decoded_name(_members(text)))
    return f"if({_is_flat(text)}, {flat_case}, {_with_outline(text, _map_by_decoded_name(_RAW_VALUES_SQL))})"


def with_field_values(df: DataFrame, source_col: str, into: str = "texts") -> DataFrame:
    """Add a column `into` that maps each JSON field name in `source_col` to its value as a string.

    Strings are unescaped, JSON null becomes SQL null, and all other values keep their raw JSON text.
    """
    to_text_lambda = (
        """(json, text) -> if(startswith(json, '"') OR text IS NULL, text, json)"""
    )
    exact_values = f"zip_with({_RAW_VALUES_SQL}, map_values(decoded), {to_text_lambda})"
    general_case = _with_outline(source_col, _map_by_decoded_name(exact_values))
    field_values = expr(
        f"if(_flat IS NOT NULL AND {_are_distinct('map_keys(_flat)')}, _flat, {general_case})"
    )
    flat_case = expr(f"if({_is_flat(source_col)}, {_parse_json(source_col)}, NULL)")
    return with_computed_once(
        df.withColumn("_flat", flat_case), into, field_values
    ).drop("_flat")


def string_value(raw_value: str) -> str:
    """Decode a raw JSON string value, returning null for any other JSON type."""
    json_array = f"'[' || {raw_value} || ']'"
    return f"""if(startswith({raw_value}, '"'), {_parse_json(json_array, "array<string>")}[0], NULL)"""


def string_elements(text: str) -> str:
    """Return the unescaped string elements of a JSON array, or null unless the input is exactly one array."""
    wrapped_fields = let(
        "wrapped", f"""'{{"":' || {text} || '}}'""", raw_fields("wrapped")
    )
    strings = (
        f"regexp_extract_all({_extract_nested_values('list')}.outer, r'{_STRING}', 0)"
    )
    unescaped = _parse_json(
        f"'[' || array_join({strings}, ',') || ']'", "array<string>"
    )
    is_single_array = rf"startswith(list, '[') AND list = btrim({text}, ' \t\r\n')"
    return let(
        "list",
        f"try_element_at({wrapped_fields}, '')",
        f"if({is_single_array}, {unescaped}, NULL)",
    )


def is_kind(raw_value: Column, kind: str) -> Column:
    """Check whether a raw JSON value has the given type from `VALUE_KINDS`."""
    return substring(raw_value, 1, 1).isin(*VALUE_KINDS[kind])


def json_string(text: str) -> str:
    """Encode the text as a quoted and escaped JSON string."""
    return f"btrim(to_json(array({text})), '[]')"


def json_object(fields: str) -> str:
    """Serialize a map of raw JSON values, as returned by `raw_fields`, to a JSON object string."""
    members = f"transform_values({fields}, (name, json) -> {json_string('name')} || ':' || json)"
    return f"'{{' || array_join(map_values({members}), ',') || '}}'"
