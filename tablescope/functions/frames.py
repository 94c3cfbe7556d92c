"""Small frames built from literals, for schema-derived tables and driver-side figures.

The rows are inlined into the plan as literal structs, so the frame lives
entirely in the JVM: no Python worker is started to produce a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def local_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) with the DDL ``schema``."""
    struct = StructType.fromDDL(schema)
    items = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
             for row in rows]
    array = F.array(*items).cast(ArrayType(struct)) if items else F.array().cast(ArrayType(struct))
    return spark.range(1).select(F.inline(array))
