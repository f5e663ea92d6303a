"""Schema evolution: columns added to the warehouse's dimension table and their raw source fields."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import DataType, StructField, StructType

from viewmill.schemas import ENVELOPE_SCHEMA

_IDENTIFIER_PATTERN = r"[a-z_][a-z0-9_]*"


class AddedColumn(NamedTuple):
    """An added column's name, dotted source field path under ``media_info``, and Spark type."""

    name: str
    field: str
    type: str

    @classmethod
    def parse(cls, spec: str) -> "AddedColumn":
        """Parse a ``name:field:type`` spec, such as ``thumbnail_url:thumbnail.url:string``."""
        return cls(*spec.split(":", 2))

    @property
    def path(self) -> list[str]:
        return ["media_info", *self.field.split(".")]


def get_field_type(schema: DataType | None, path: Sequence[str]) -> DataType | None:
    """Return the type of the nested struct field at ``path``, or None if it does not exist."""
    for name in path:
        schema = (
            schema[name].dataType
            if isinstance(schema, StructType) and name in schema.names
            else None
        )
    return schema


def _with_field(
    existing_type: DataType | None, path: Sequence[str], target_type: DataType
) -> DataType:
    if not path and existing_type in (None, target_type):
        return target_type
    if not path or not isinstance(existing_type, StructType | None):
        raise ValueError(
            f"a field that is read as {existing_type.simpleString()} cannot also give {target_type.simpleString()}"
        )
    fields = {field.name: field.dataType for field in existing_type or []}
    fields[path[0]] = _with_field(fields.get(path[0]), path[1:], target_type)
    return StructType([StructField(*field) for field in fields.items()])


def build_envelope_schema(added_columns: Sequence[AddedColumn]) -> str:
    """Return the envelope schema DDL, extended with the added columns' source fields.

    Raises ValueError on a type conflict or an invalid column name.
    """
    if not added_columns:
        return ENVELOPE_SCHEMA
    schema = StructType.fromDDL(ENVELOPE_SCHEMA)
    for column in added_columns:
        if not re.fullmatch(_IDENTIFIER_PATTERN, column.name):
            raise ValueError(
                f"{column.name!r} is not a column name of lower-case letters, digits and '_'"
            )
        schema = _with_field(schema, column.path, DataType.fromDDL(column.type))
    return schema.toDDL()
