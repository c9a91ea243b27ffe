"""Reference implementation for testing the Spark expressions, based on Python's JSON parser."""

import json
import re


class JsonNumber(str):
    """A JSON number that preserves its source text."""

    def __repr__(self):
        return f"Number({str(self)})"


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject_constant,
    )


def parse_object(text):
    """Parse ``text`` into a dict, or return None if it is not exactly one JSON object."""
    try:
        parsed = parse(text)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def json_type(value):
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "null")


def as_type(value, data_type):
    value_type = json_type(value)
    if (
        data_type == "bigint"
        and value_type == "number"
        and re.fullmatch(r"-?\d+", value)
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    if data_type == "double" and value_type == "number":
        return float(value)
    return value if value_type == data_type else None
