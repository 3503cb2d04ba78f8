"""Which stored column holds which source column.

Source files may repeat a column name, spell it in several letter cases, put dots in it or
use the name of a lineage column. A source column is therefore known by its name and by its
*occurrence*: 1 for the first column of that name in a file (ignoring letter case), 2 for the
next. Files that spell a name differently share one stored column; two columns of one file
never do. The choice is recorded beside the table, so later runs store the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import session as S
from sluice.functions.stringify import safe_name

RECORD_SCHEMA = "source_name string, occurrence int, stored_name string"


def source_keys(names: Column) -> Column:
    """Each name of an array as (folded name, occurrence), in order."""
    folded = F.transform(names, F.lower)
    return F.transform(
        folded,
        lambda name, i: F.struct(
            name.alias("name"),
            F.size(F.filter(F.slice(folded, 1, i + 1), lambda earlier: earlier == name)).alias("occurrence"),
        ),
    )


class ColumnNames:
    """Stored names by source column, kept from run to run."""

    def __init__(self, recorded: list[tuple[str, int, str]] = ()):
        self.recorded = set(recorded)
        self.stored = {(name.lower(), n): stored for name, n, stored in recorded}
        self.new: list[tuple[str, int, str]] = []

    def add(self, columns: list[tuple[str, int]]) -> None:
        """Name source columns not seen before; names that can stay as they are come first."""
        used = {s.lower() for s in self.stored.values()}
        for name, n in sorted(columns, key=lambda c: (c[1], safe_name(c[0]) != c[0])):
            key = (name.lower(), n)
            if key not in self.stored:
                base = safe_name(name)
                candidate, i = (base, 1) if n == 1 else (f"{base}_{n}", n)
                while candidate.lower() in used:
                    i += 1
                    candidate = f"{base}_{i}"
                used.add(candidate.lower())
                self.stored[key] = candidate
            entry = (name, n, self.stored[key])
            if entry not in self.recorded:
                self.recorded.add(entry)
                self.new.append(entry)

    def spelling_occurrences(self, spellings: list[tuple[str, bool]]) -> list[tuple[str, int]]:
        """Occurrences for JSON keys, given as (key, whether a record also spells it otherwise).

        Keys of one record have no fixed order, so each spelling that shares a record with
        another one gets an occurrence of its own, the recorded one where it is free.
        """
        before: dict[str, int] = {}
        for name, n, _ in self.recorded:
            before[name] = max(n, before.get(name, 0))
        taken: dict[str, set[int]] = {}
        out = []
        for name, shared in spellings:
            n = before.get(name, 1)
            if shared:
                own = taken.setdefault(name.lower(), set())
                while n in own:
                    n += 1
                own.add(n)
            out.append((name, n))
        return out

    def of(self, name: str, occurrence: int = 1) -> str:
        return self.stored[(name.lower(), occurrence)]


def read_names(spark: SparkSession, location: str) -> ColumnNames:
    if not S.has_data_files(spark, location):
        return ColumnNames()
    rows = spark.read.schema(RECORD_SCHEMA).parquet(location).distinct().collect()
    return ColumnNames(sorted(tuple(r) for r in rows))


def record_names(spark: SparkSession, names: ColumnNames, location: str) -> None:
    """Append the names chosen since the last call; call it before writing rows under them."""
    if names.new:
        S.local_frame(spark, names.new, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(location)
        names.new = []


def recorded_names(spark: SparkSession, location: str) -> DataFrame:
    """The record as a frame: source name, its occurrence in a file, stored name."""
    return spark.read.schema(RECORD_SCHEMA).parquet(location).distinct()
