"""Parse Avro writer schemas into the type information that determines their binary encoding."""

import json
from dataclasses import dataclass, field
from typing import Any

# Sizes of the fixed-width Avro primitives, in bytes.
_FIXED_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
# Variable-width Avro primitives, mapped to their Spark types.
_SPARK_TYPES = {"int": "int", "long": "bigint", "string": "string", "bytes": "binary"}


@dataclass(eq=False)
class AvroType:
    """An Avro type with all named references resolved. Recursive types reference themselves.

    Attributes:
        kind: The Avro type name, or ``union``. All fixed-width types use ``fixed``, and records
            with unbounded recursion use ``endless``.
        parts: Child types: record fields, union branches, the array item, or the map key and value.
        size: The byte size of a ``fixed``, or the number of ``enum`` symbols or ``union`` branches.
        names: The field names of a record.
    """

    kind: str
    parts: list["AvroType"] = field(default_factory=list)
    size: int = 0
    names: list[str] = field(default_factory=list)

    def spark_type(self) -> str | None:
        """Return the Spark type for an int, long, string, bytes, or an array of these."""
        if self.kind == "array":
            return f"array<{self.parts[0].spark_type()}>"
        return _SPARK_TYPES.get(self.kind)


def parse_record_fields(schema_json: str) -> dict[str, AvroType]:
    """Return the fields in schema order, or an empty dict if this is not a valid record schema."""
    try:
        record = _resolve_type(json.loads(schema_json), {}, "")
        return dict(zip(record.names, record.parts))
    except (ValueError, KeyError, TypeError, AttributeError):
        return {}


def _resolve_type(
    schema: Any, named_types: dict[str, AvroType], namespace: str
) -> AvroType:
    if isinstance(schema, list):
        branches = [_resolve_type(branch, named_types, namespace) for branch in schema]
        return AvroType("union", branches, size=len(branches))
    if isinstance(schema, str):
        if schema in _FIXED_SIZES:
            return AvroType("fixed", size=_FIXED_SIZES[schema])
        if schema in _SPARK_TYPES:
            return AvroType(schema)
        return named_types.get(f"{namespace}.{schema}") or named_types[schema]

    kind = schema["type"]
    if kind == "array":
        return AvroType(kind, [_resolve_type(schema["items"], named_types, namespace)])
    if kind == "map":
        return AvroType(
            kind,
            [
                AvroType("string"),
                _resolve_type(schema["values"], named_types, namespace),
            ],
        )
    if kind in ("record", "enum", "fixed"):
        return _define_named_type(schema, named_types, namespace)
    return _resolve_type(kind, named_types, namespace)


def _define_named_type(
    schema: dict, named_types: dict[str, AvroType], namespace: str
) -> AvroType:
    """Register and resolve a named type, so its own fields and later types can reference it."""
    prefix, _, name = schema["name"].rpartition(".")
    namespace = prefix or schema.get("namespace", namespace)
    avro_type = named_types[f"{namespace}.{name}" if namespace else name] = AvroType(
        schema["type"]
    )
    if avro_type.kind == "record":
        avro_type.names = [field_def["name"] for field_def in schema["fields"]]
        avro_type.parts = [
            _resolve_type(field_def["type"], named_types, namespace)
            for field_def in schema["fields"]
        ]
        if _has_unbounded_recursion(avro_type):
            avro_type.kind = "endless"
    else:
        avro_type.size = (
            len(schema["symbols"]) if avro_type.kind == "enum" else int(schema["size"])
        )
    return avro_type


def _has_unbounded_recursion(record: AvroType) -> bool:
    """Check whether a record references itself with no union, array or map to end the recursion."""
    visited, stack = set(), [record]
    while stack:
        unvisited = {
            child for child in stack.pop().parts if child.kind == "record"
        } - visited
        visited |= unvisited
        stack.extend(unvisited)
    return record in visited
