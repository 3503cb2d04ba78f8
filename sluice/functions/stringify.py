"""Turn typed columns into their text form, keeping names and positions.

Scalars take Spark's string cast (decimals keep their scale, doubles the shortest form
that reads back to the same value, timestamps are written in UTC). Struct, array and
map columns become one JSON text per top-level column and are never flattened. Binary
is cast to text as is, never to JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns the loader adds to every row; a data column with one of these names is renamed.
LINEAGE_COLUMNS = (
    "_batch_id",
    "_run_id",
    "_source_file_name",
    "_source_file_hash",
    "_ingestion_timestamp",
    "_ingestion_date",
    "_record_seq",
    "_source_row_uuid",
)

CLASH_PREFIX = "src"


# Characters replaced by an underscore in stored column names (a dot would read as a
# struct field; the others are rejected by some Parquet writers and readers).
UNSAFE_NAME_CHARS = ".,;{}()\n\t= "


def safe_name(name: str) -> str:
    """The stored name of a data column: dots and other unsafe characters become
    underscores, an empty name becomes ``unnamed``, and a lineage name gets a prefix."""
    out = "".join("_" if ch in UNSAFE_NAME_CHARS else ch for ch in (name or ""))
    if not out.strip("_"):
        out = "unnamed" if not out else out
    if out in LINEAGE_COLUMNS or out == "_corrupt_record":
        out = CLASH_PREFIX + out
    return out


def to_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col)
    if isinstance(dtype, T.TimestampType):
        # Shift by the session zone so that the string cast shows UTC wall time.
        return F.to_utc_timestamp(col, F.current_timezone()).cast("string")
    return col.cast("string")


def stringify_columns(df: DataFrame, rename=None) -> list[tuple[str, Column]]:
    """(output name, text column) for every top-level column of ``df``, in order."""
    rename = rename or safe_name
    out = []
    for f in df.schema.fields:
        out.append((rename(f.name), to_text(F.col(f"`{f.name}`"), f.dataType)))
    return out


def stringify(df: DataFrame, rename=None) -> DataFrame:
    return df.select(*[c.alias(n) for n, c in stringify_columns(df, rename)])
