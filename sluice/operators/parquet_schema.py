"""Parquet footer schemas, read on executors from the last bytes of each file.

Files of one folder may disagree on column types (an amount stored as decimal in some
files and as double in others). Reading each file's footer lets the scan group files by
schema so that no single read meets a conflict. Only the footer bytes travel to Python.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sluice.functions.files import PARQUET_MAGIC_HEX

# A Parquet file ends with its footer, the footer's length (4 bytes, lowest first) and 4 letters.
ENDING_BYTES = 8


def footer_tail(content: str = "content", length: str = "length", magic: Column | None = None) -> Column:
    """The trailing bytes of a Parquet file from its footer on (null for other files)."""
    size_bytes = [f"hex(substring({content}, {length} - {k}, 1))" for k in (4, 5, 6, 7)]
    footer = f"CAST(conv(concat({', '.join(size_bytes)}), 16, 10) AS BIGINT)"
    tail = F.expr(f"substring({content}, CAST(greatest(1, {length} - {footer} - {ENDING_BYTES} - 3) AS INT))")
    if magic is None:
        return tail
    return F.when(magic == PARQUET_MAGIC_HEX, tail)


def _schema_of(tail: bytes | None) -> str | None:
    if tail is None:
        return None
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.errors import PySparkTypeError
    from pyspark.sql.pandas.types import from_arrow_schema

    try:
        schema = pq.read_schema(pa.BufferReader(bytes(tail)))
    except (pa.ArrowInvalid, OSError):
        return None
    try:
        types = [f.dataType.simpleString().upper() for f in from_arrow_schema(schema).fields]
    except PySparkTypeError:
        # A type without a counterpart keeps its own name; such files still get a read of their own.
        types = [str(t).upper() for t in schema.types]
    return json.dumps([list(c) for c in zip(schema.names, types)])


@pandas_udf(T.StringType())
def parquet_schema_json(tails: pd.Series) -> pd.Series:
    """JSON list of [column name, Spark SQL type name] pairs, in file order; null for a damaged footer."""
    return tails.map(_schema_of)


def parquet_columns(schema_json: Column) -> Column:
    """The schema JSON as an array of structs (name, type)."""
    return F.from_json(schema_json, "array<array<string>>")
