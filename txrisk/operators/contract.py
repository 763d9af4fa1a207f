"""Validate messages against a JSON Schema contract using column expressions."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator
from importlib import resources
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    rint,
    size,
    try_element_at,
    when,
)

from txrisk.functions.numeric import all_of, is_finite
from txrisk.functions.strict_json import entries, json_type, get_json_field
from txrisk.sources.storage import Location

SEPARATOR = "; "

NUMBER_LIMITS = {
    "minimum": operator.ge,
    "maximum": operator.le,
    "exclusiveMinimum": operator.gt,
    "exclusiveMaximum": operator.lt,
}
LENGTH_LIMITS = {"minLength": operator.ge, "maxLength": operator.le}
OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
ENFORCED_KEYWORDS = {
    "type",
    "pattern",
    "enum",
    *OBJECT_KEYWORDS,
    *NUMBER_LIMITS,
    *LENGTH_LIMITS,
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "format",
    "default",
    "examples",
}

JsonSchema = dict[str, Any]


class Contract:
    """A JSON Schema that messages must satisfy. Unsupported keywords raise an error instead of being ignored."""

    def __init__(self, schema: JsonSchema):
        _require_supported_keywords(schema, ())
        self._schema = schema

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Contract:
        """Read a schema file from any file system accessible to Spark."""
        return cls(json.loads(Location.of(spark, path).read_text()))

    @classmethod
    def bundled(cls, name: str = "transaction") -> Contract:
        """Read one of the schema files in ``txrisk/event_schemas``."""
        return cls(
            json.loads(
                (
                    resources.files("txrisk") / "event_schemas" / f"{name}.json"
                ).read_text()
            )
        )

    def violations(self, document: Column) -> Column:
        """Return a variant's ``field:rule`` violation codes, sorted and joined by ``SEPARATOR``; empty if valid.

        A missing or wrongly typed value reports only its ``required`` or ``type`` violation.
        """
        checks = dict(_iter_violation_checks(self._schema, document, (), document))
        return concat_ws(
            SEPARATOR, *(when(checks[code], code) for code in sorted(checks))
        )


def _field_name(path: tuple[str, ...]) -> str:
    return ".".join(path) or "root"


def _require_supported_keywords(schema: JsonSchema, path: tuple[str, ...]) -> None:
    if not isinstance(schema, dict):
        raise ValueError(f"the rules for {_field_name(path)} must be an object")
    unsupported = set(schema) - ENFORCED_KEYWORDS - ANNOTATION_KEYWORDS
    if not isinstance(schema.get("additionalProperties", True), bool):
        unsupported.add("additionalProperties other than true or false")
    if not all(isinstance(option, str) for option in schema.get("enum", [])):
        unsupported.add("enum values other than strings")
    if unsupported:
        raise ValueError(
            f"cannot enforce on {_field_name(path)}: {', '.join(sorted(unsupported))}"
        )
    for key, subschema in schema.get("properties", {}).items():
        _require_supported_keywords(subschema, (*path, key))


def _iter_violation_checks(
    schema: JsonSchema, document: Column, path: tuple[str, ...], value: Column
) -> Iterator[tuple[str, Column]]:
    """Yield a violation code and failure condition for each rule on ``value`` at ``path`` and its nested fields."""
    name = _field_name(path)
    value_type = json_type(value)
    fields = entries(value)

    declared_type = schema.get("type", [])
    allowed_types = [declared_type] if isinstance(declared_type, str) else declared_type
    has_valid_type = (
        value_type.isin(allowed_types) if allowed_types else value_type.isNotNull()
    )
    if not allowed_types or {"number", "integer"} & set(allowed_types):
        number = get_json_field(document, *path, kind="double")
        if "integer" in allowed_types:
            has_valid_type |= (value_type == "number") & (number == rint(number))
        in_range = is_finite(number) & _is_within_limits(number, NUMBER_LIMITS, schema)
        yield f"{name}:range", has_valid_type & (value_type == "number") & ~in_range
    if allowed_types:
        yield f"{name}:type", ~has_valid_type

    text = get_json_field(document, *path, kind="string")
    if "enum" in schema:
        yield f"{name}:enum", has_valid_type & ~(
            (value_type == "string") & text.isin(schema["enum"])
        )
    if "pattern" in schema:
        yield f"{name}:pattern", has_valid_type & (
            value_type == "string"
        ) & ~text.rlike(_to_java_pattern(schema["pattern"]))
    if schema.keys() & LENGTH_LIMITS:
        yield f"{name}:length", has_valid_type & (
            value_type == "string"
        ) & ~_is_within_limits(length(text), LENGTH_LIMITS, schema)

    def get_field(key: str) -> Column:
        return try_element_at(fields, lit(key))

    properties = schema.get("properties", {})
    if schema.get("additionalProperties") is False:
        yield f"{name}:unknown", size(fields) > sum(
            get_field(key).isNotNull().cast("int") for key in properties
        )
    for key in schema.get("required", []):
        yield f"{_field_name((*path, key))}:required", fields.isNotNull() & get_field(
            key
        ).isNull()
    for key, subschema in properties.items():
        yield from _iter_violation_checks(
            subschema, document, (*path, key), get_field(key)
        )


def _is_within_limits(value: Column, comparators: dict, schema: JsonSchema) -> Column:
    return all_of(
        compare(value, schema[keyword])
        for keyword, compare in comparators.items()
        if keyword in schema
    )


def _to_java_pattern(pattern: str) -> str:
    """Make ``$`` match only at the end of input, as in JSON Schema. Java also matches it before a trailing newline."""
    token_pattern = r"\\.|\[(?:\\.|[^\]\\])*\]|\$"
    return re.sub(
        token_pattern, lambda match: r"\z" if match[0] == "$" else match[0], pattern
    )
