"""Parse JSON objects into their top-level members and serialize them back to JSON.

A member is a ``struct<name, json_type, value>``. ``value`` holds the unescaped content for
strings and the JSON text for all other types, with numbers preserved exactly as written.

Neither Spark parser is sufficient on its own. ``parse_json`` rejects duplicate keys,
``from_json`` cannot distinguish ``1`` from ``"1"``, and both lose precision on long numbers and
ignore trailing text. Strings and numbers are therefore tagged before calling ``from_json``:
``"abc"`` becomes ``"|abc"`` and ``1.50`` becomes ``"1.50|"``. A numeric array is tagged as a
single token, ``"[1,2]|"``, to avoid one regex replacement per vector element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vecferry.functions.sql_text import literal, quoted

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NUMBER_LIST = rf"\[ *+{_NUMBER}(?: *+, *+{_NUMBER})*+ *+\]"

# An unterminated string matches to the end of the input, and a number used as a key is left
# untagged. In both cases, invalid JSON remains invalid after tagging.
_UNTAGGED_TOKEN_PATTERN = (
    rf'(?s)"({_STRING_CONTENT})"?|({_NUMBER}|{_NUMBER_LIST})(?!\s*+:)'
)
_TAGGED_TOKEN_PATTERN = rf'(")\|({_STRING_CONTENT}")|"([^|"]++)\|"'

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', \
'columnNameOfCorruptRecord', 'broken')"
)

_ENTRY_TO_MEMBER_SQL = f"""named_struct(
    'name', substr(entry.key, 2),
    'json_type', CASE
        WHEN entry.value IS NULL THEN 'null'
        WHEN startswith(entry.value, '|') THEN 'string'
        WHEN startswith(entry.value, '[') THEN 'array'
        WHEN endswith(entry.value, '|') THEN 'number'
        WHEN startswith(entry.value, '{{') THEN 'object'
        ELSE 'boolean' END,
    'value', CASE
        WHEN entry.value IS NULL THEN 'null'
        WHEN startswith(entry.value, '|') THEN substr(entry.value, 2)
        WHEN endswith(entry.value, '|') THEN replace(entry.value, '|')
        ELSE regexp_replace(entry.value, {literal(_TAGGED_TOKEN_PATTERN)}, '$1$2$3') END)"""


def members(column: str) -> Column:
    """Parse the JSON in ``column`` into members, keeping the last occurrence of a duplicate key.

    Returns null unless the input is exactly one valid JSON object.
    """
    deduplicated_entries = """IF(
        size(array_distinct(map_keys(object))) = size(object),
        map_entries(object),
        filter(map_entries(object), (entry, i) ->
            NOT array_contains(slice(map_keys(object), i + 2, size(object)), entry.key)))"""
    members_sql = f"transform({deduplicated_entries}, entry -> {_ENTRY_TO_MEMBER_SQL})"
    return F.expr(_let("object", _parse_tagged_object(column), members_sql))


def is_object(column: str) -> Column:
    """Return whether ``column`` contains exactly one valid JSON object."""
    return F.expr(f"{_parse_tagged_object(column)} IS NOT NULL")


def get_member(members_column: str, name: str) -> Column:
    """Return the member with the given name, or null if it is missing."""
    return F.expr(
        f"get(filter({quoted(members_column)}, m -> m.name = {literal(name)}), 0)"
    )


def member_names(members_column: str) -> Column:
    """Return the member names in ascending order, or an empty array for null input."""
    return F.expr(f"coalesce(sort_array({quoted(members_column)}.name), array())")


def typed_value(member: Column, data_type: str) -> Column:
    """Cast the member's value to ``data_type``, returning null on a type mismatch or integer overflow.

    Types are not coerced: a quoted number is not a number, and ``2.0`` is not an integer.
    """
    json_type = member["json_type"]
    value = member["value"]
    if data_type in ("string", "boolean"):
        return F.when(json_type == data_type, value.cast(data_type))
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return F.when(
            (json_type == "number") & value.rlike(r"^-?\d+$"), value.try_cast(data_type)
        )
    if data_type in ("float", "double"):
        return F.when(json_type == "number", value.cast(data_type))
    if data_type in ("array<float>", "array<double>"):
        is_numeric_array = (json_type == "array") & value.rlike(r"^\[[-+., \deE]*+\]$")
        elements_text = F.btrim(value, F.lit("[]"))
        elements = F.when(elements_text != "", F.split(elements_text, ",")).otherwise(
            F.array()
        )
        return F.when(is_numeric_array, elements.cast(data_type))
    raise ValueError(f"a JSON member cannot be read as {data_type}")


def to_json_text(value: Column) -> Column:
    """Serialize any value to JSON, including scalars, which ``to_json`` does not accept."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.regexp_extract(F.to_json(F.array(value), options), r"(?s)^\[(.*)\]$", 1)


def json_text(member: Column) -> Column:
    """Serialize the member's value to JSON."""
    value = member["value"]
    return F.when(member["json_type"] == "string", to_json_text(value)).otherwise(value)


def format_pair(name: Column, value_json: Column) -> Column:
    """Format a JSON key-value pair as ``"name":value``."""
    return F.concat(to_json_text(name), F.lit(":"), value_json)


def format_pairs(member_array: Column) -> Column:
    return F.transform(member_array, lambda m: format_pair(m["name"], json_text(m)))


def format_object(pairs: Column) -> Column:
    """Build a JSON object from an array of ``"name":value`` strings, skipping null elements."""
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def _parse_tagged_object(column: str) -> str:
    """Return SQL that parses a JSON object into a map of tagged keys and values, keeping duplicate keys."""
    tagged = f"""regexp_replace({quoted(column)}, {literal(_UNTAGGED_TOKEN_PATTERN)}, '"$2|$1"')"""
    # The untagged key "end" is a sentinel that cannot occur in tagged text. It is in the second
    # array element only if the input was a single value with no trailing content.
    wrapped = f"""concat('{{"items":[', {tagged}, ',{{"end":null}}]}}')"""
    parsed = f"from_json({wrapped}, 'items array<map<string,string>>, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = "parsed.broken IS NULL AND map_contains_key(get(parsed.items, 1), 'end')"
    return _let("parsed", parsed, f"IF({is_valid}, get(parsed.items, 0), NULL)")


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"
