"""Small driver-side tables as literal DataFrames.

Iterative jobs rebuild a tiny table (k centroids per run) every iteration.
``createDataFrame`` on a Python list goes through a pickled RDD, which costs
Python workers and a job per scan; a table
parsed from one JSON literal is folded by the optimizer into a local relation
that lives in the plan.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _jsonable(v, dtype: T.DataType):
    if v is None:
        return None
    if isinstance(dtype, T.ArrayType):
        return [_jsonable(e, dtype.elementType) for e in v]
    if isinstance(dtype, T.StructType):
        return {f.name: _jsonable(e, f.dataType) for e, f in zip(v, dtype.fields)}
    return v


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: str | T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` with the given schema (DDL or StructType).

    The rows travel as one JSON string literal, parsed once by ``from_json``."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    payload = json.dumps([_jsonable(tuple(r), schema) for r in rows])
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(payload), T.ArrayType(schema)))
    )
