"""Schema inference for JSON lines, field by field, the way a reader without a declared schema
infers it: integers give bigint, numbers with fractions give double, booleans give boolean, any
mix of numbers, booleans or text gives string, objects give structs of their merged fields sorted
by name, arrays give arrays of their merged element type, and a field seen only as null (or arrays
seen only empty) gives string (or array<string>).  Nulls never change a type.

The types of all lines are merged on the executors; the driver receives the merged type alone.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.json_records import V, parse_objects

_NAME_OR_OBJECT = re.compile(r"`(?:[^`]|``)*`|OBJECT<")


def _reader_type(merged: T.DataType) -> T.DataType:
    """The type a JSON reader gives to a merged type; values of several kinds (a variant) are text."""
    if isinstance(merged, T.StructType):
        fields = sorted(merged.fields, key=lambda f: f.name)
        return T.StructType([T.StructField(f.name, _reader_type(f.dataType)) for f in fields])
    if isinstance(merged, T.ArrayType):
        return T.ArrayType(_reader_type(merged.elementType))
    if isinstance(merged, T.IntegralType):
        return T.LongType()
    if isinstance(merged, (T.FractionalType, T.DecimalType)):  # decimals are numbers with a fraction, if only ".0"
        return T.DoubleType()
    return merged if isinstance(merged, T.BooleanType) else T.StringType()


def infer_schema(lines: DataFrame, line_col: str = "line") -> T.StructType:
    """The merged schema of all JSON-object lines; malformed lines add nothing."""
    merged = parse_objects(lines, line_col).agg(F.schema_of_variant_agg(V)).first()[0]
    ddl = _NAME_OR_OBJECT.sub(lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged)
    found = T.StructType.fromDDL(f"line {ddl}")["line"].dataType
    return _reader_type(found) if isinstance(found, T.StructType) else T.StructType()


def ddl_type(kind: T.DataType) -> str:
    """The type as Spark reads it in a table definition; names that are no plain words are quoted."""
    if isinstance(kind, T.StructType):
        def name(n):
            return n if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", n) else f"`{n.replace('`', '``')}`"
        return f"struct<{','.join(f'{name(f.name)}:{ddl_type(f.dataType)}' for f in kind.fields)}>"
    return f"array<{ddl_type(kind.elementType)}>" if isinstance(kind, T.ArrayType) else kind.simpleString()


def schema_rows(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, ddl_type(f.dataType)) for f in schema.fields]
