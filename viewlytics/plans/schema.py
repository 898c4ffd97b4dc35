"""What the landed JSON actually holds: the inferred schema, and fields the declared schema misses.

A fixed-schema load silently drops keys it does not declare. These jobs list every leaf the landed lines carry,
with its merged JSON type, and report undeclared leaves with when and where they first appeared.

Each line is parsed once into Spark's VARIANT type (single-quoted JSON accepted) and the per-line schemas are merged
by the ``schema_of_variant_agg`` aggregate, map-side first, so inference is one distributed pass in the JVM and only
the merged schema reaches the driver. Variant types map to the types Spark's JSON reader would infer: integers are
bigint, numbers with a fraction or exponent double (integers mixed with them too), and conflicting types (string or
object mixed with anything else) or keys that only ever hold null become string.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.schemas import EVENT_SCHEMA, leaf_paths
from viewlytics.sources.landing import read_landing_files, visible_lines

# Variant schema tokens and the Spark SQL types they stand for: conflicts (VARIANT) and null-only keys (VOID) read as
# strings, objects are structs.
_CONFLICT_OR_NULL = re.compile(r"\b(VARIANT|VOID)(?=[,>]|$)")
_OBJECT = re.compile(r"\bOBJECT<")


def type_name(dt: T.DataType) -> str:
    """Spark SQL name of a leaf type: bigint, double, boolean, string, array<string>, ..."""
    return dt.simpleString()


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Visible, non-blank, non-corrupt lines with batchDate, sourceFile and the line as a VARIANT ``v``.

    Sets the session to keep a repeated key's last value, as the JSON reader does; else such a line would not parse.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (
        visible_lines(lines).where(~F.col("corrupt"))
        .select("batchDate", "sourceFile", F.from_json("line", "variant").alias("v"))
        .where(F.col("v").isNotNull())
    )


def _json_types(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _json_types(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_json_types(dt.elementType))
    if isinstance(dt, T.DecimalType):  # numbers with a fraction or exponent, 1.0 included
        return T.DoubleType()
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dt, T.FloatType):
        return T.DoubleType()
    return dt


def _struct_type(merged: str | None) -> T.StructType:
    """The struct that a merged variant schema describes; empty when it is no object."""
    if merged is None or not merged.startswith("OBJECT<"):
        return T.StructType([])
    ddl = _OBJECT.sub("STRUCT<", _CONFLICT_OR_NULL.sub("STRING", merged))
    parsed = T.DataType.fromDDL(ddl)
    return _json_types(parsed)


def infer_schema(spark: SparkSession, lines: DataFrame) -> T.StructType:
    """The merged schema of all parsed lines, as Spark's JSON reader would infer it."""
    return _struct_type(parsed_lines(lines).agg(F.schema_of_variant_agg("v").alias("s")).first()["s"])


def schema_leaves(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per leaf: path (dotted), type."""
    rows = [(path, type_name(dt)) for path, dt in leaf_paths(schema)]
    return spark.createDataFrame(rows, "path string, type string")


def inferred_schema(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every leaf path present in some parsed line with its merged type: path, type."""
    return schema_leaves(spark, infer_schema(spark, lines))


def _at(v: Column, path: str) -> Column:
    """The value at a dotted key path of a parsed line (a JSON null included), or null when a key is absent."""
    quoted = "".join("['" + part.replace("'", "\\'") + "']" for part in path.split(".")) if path else ""
    return F.variant_get(v, "$" + quoted, "variant")


def has_key_path(v: Column, path: str) -> Column:
    """True when the parsed line holds the dotted key path, whatever its value."""
    return _at(v, path).isNotNull()


def declared_structs(declared: T.StructType, path: str = "") -> dict[str, T.StructType]:
    """Every struct of a schema by its dotted path; the record itself has the empty path."""
    out = {path: declared}
    for field in declared.fields:
        if isinstance(field.dataType, T.StructType):
            out |= declared_structs(field.dataType, f"{path}.{field.name}".lstrip("."))
    return out


def undeclared_paths(lines: DataFrame, declared: T.StructType = EVENT_SCHEMA) -> list[str]:
    """Leaf paths that some parsed line holds and the declared schema lacks (case-sensitive).

    Each declared struct is merged on its own over the lines where it is an object, all in one pass. A line that
    holds another type there, or in a declared leaf, is no drift and hides none.
    """
    structs = declared_structs(declared)
    merged = parsed_lines(lines).agg(*[
        F.schema_of_variant_agg(F.when(F.schema_of_variant(_at(F.col("v"), path)).startswith("OBJECT<"),
                                       _at(F.col("v"), path))).alias(str(i))
        for i, path in enumerate(structs)]).first()
    return [
        leaf
        for i, (path, struct) in enumerate(structs.items())
        for field in _struct_type(merged[str(i)]).fields if field.name not in struct.names
        for leaf, _ in leaf_paths(T.StructType([field]), f"{path}." if path else "")
    ]


def schema_drift(spark: SparkSession, lines: DataFrame, declared: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Undeclared leaf paths: path, files (distinct files holding it), lines, firstBatchDate."""
    paths = undeclared_paths(lines, declared)
    if not paths:
        return spark.createDataFrame([], "path string, files bigint, lines bigint, firstBatchDate date")
    found = F.filter(F.array(*[F.when(has_key_path(F.col("v"), p), F.lit(p)) for p in paths]),
                     lambda p: p.isNotNull())
    hits = parsed_lines(lines).select("batchDate", "sourceFile", F.explode(found).alias("path"))
    return hits.groupBy("path").agg(
        F.count_distinct("batchDate", "sourceFile").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.min("batchDate").alias("firstBatchDate"),
    )


def infer_landing_schema(spark: SparkSession, root: str) -> DataFrame:
    """``inferred_schema`` of the files under a landing root, read in one parallel scan."""
    return inferred_schema(spark, read_landing_files(spark, root))
