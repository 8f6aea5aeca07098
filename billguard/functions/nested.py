"""Flattening nested rows into path-named columns.

Structs expand into ``parent_child`` columns, one projection per nesting
level; arrays are exploded with ``explode_outer`` (so a null or empty array
still gives one row). Sibling arrays multiply rows, as a flattened view of a
document does; maps are left as they are. The loop inspects only the schema,
so the plan grows by one projection or generator per level, not per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_dataframe(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand every struct and explode every array until no nested column remains."""
    while True:
        fields = df.schema.fields
        if any(isinstance(f.dataType, StructType) for f in fields):
            cols = []
            for f in fields:
                if isinstance(f.dataType, StructType):
                    cols += [
                        F.col(f"{_quoted(f.name)}.{_quoted(c.name)}").alias(f"{f.name}{sep}{c.name}")
                        for c in f.dataType.fields
                    ]
                else:
                    cols.append(F.col(_quoted(f.name)))
            df = df.select(*cols)
            continue
        arrays = [f.name for f in fields if isinstance(f.dataType, ArrayType)]
        if not arrays:
            return df
        name = arrays[0]
        df = df.select(
            *[F.col(_quoted(f.name)) for f in fields if f.name != name],
            F.explode_outer(F.col(_quoted(name))).alias(name),
        )
