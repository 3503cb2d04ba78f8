import decimal
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sluice.operators import scan as SC
from sluice.operators.parquet_schema import parquet_columns
from sluice.sources.landing import LandingFolder, list_files


def write_files(root):
    # Made-up claims: amount as decimal in one file and as double in the other, a nested
    # struct, list and map, and columns named like a lineage column or with a dot.
    a = pa.table(
        {
            "claim_id": pa.array([1, 2], pa.int64()),
            "amount": pa.array([decimal.Decimal("10.50"), None], pa.decimal128(12, 2)),
            "claimant": pa.array([{"name": "A", "age": None}, None], pa.struct([("name", pa.string()), ("age", pa.int32())])),
            "codes": pa.array([["x", "y"], []], pa.list_(pa.string())),
            "attrs": pa.array([[("k", None)], None], pa.map_(pa.string(), pa.string())),
        }
    )
    b = pa.table(
        {
            "claim_id": pa.array([3], pa.int64()),
            "amount": pa.array([10000000.0], pa.float64()),
            "_run_id": pa.array(["r"], pa.string()),
            "a.b": pa.array(["dot"], pa.string()),
        }
    )
    os.makedirs(root, exist_ok=True)
    pq.write_table(a, os.path.join(root, "a.parquet"))
    pq.write_table(b, os.path.join(root, "b.pq"))


def test_conflicting_types_are_read_as_text(spark, tmp_root):
    write_files(tmp_root)
    m = list_files(spark, LandingFolder(tmp_root), footers=True)
    types = {
        (r["rel_path"], c[0]): c[1]
        for r in m.select("rel_path", parquet_columns(F.col("parquet_schema")).alias("cols")).collect()
        for c in r["cols"]
    }
    assert types[("a.parquet", "amount")] == "DECIMAL(12,2)" and types[("b.pq", "amount")] == "DOUBLE"
    parsed = SC.scan_parquet(spark, m)
    columns = parsed.schema[SC.RECORD].dataType.names
    assert "src_run_id" in columns and "a_b" in columns
    rows = {r["claim_id"]: r for r in SC.numbered_records(parsed, m, columns).collect()}
    assert rows["1"]["amount"] == "10.50" and float(rows["3"]["amount"]) == 10000000.0
    assert json.loads(rows["1"]["claimant"]) == {"name": "A"}
    assert json.loads(rows["1"]["codes"]) == ["x", "y"] and json.loads(rows["1"]["attrs"]) == {"k": None}
    assert rows["2"]["claimant"] is None and rows["2"]["attrs"] is None
    assert rows["3"]["src_run_id"] == "r" and rows["3"]["a_b"] == "dot" and rows["3"]["claimant"] is None


def test_data_column_named_like_file_metadata(spark, tmp_root):
    # Made-up file whose data has a column called _metadata.
    os.makedirs(tmp_root, exist_ok=True)
    pq.write_table(pa.table({"id": [1, 2], "_metadata": ["x", "y"]}), os.path.join(tmp_root, "m.parquet"))
    m = list_files(spark, LandingFolder(tmp_root), footers=True)
    parsed = SC.scan_parquet(spark, m)
    rows = sorted((r["seq"], r["id"], r["_metadata"]) for r in SC.numbered_records(parsed, m, ["id", "_metadata"]).collect())
    assert rows == [(0, "1", "x"), (1, "2", "y")]


def test_damaged_files_are_set_aside_by_name(spark, tmp_root):
    write_files(tmp_root)
    # Made-up damage: the right first and last letters around bytes that are no footer.
    with open(os.path.join(tmp_root, "broken.parquet"), "wb") as fh:
        fh.write(b"PAR1" + b"x" * 40 + b"\x10\x00\x00\x00PAR1")
    m = list_files(spark, LandingFolder(tmp_root), footers=True)
    parsed = SC.scan_parquet(spark, m)
    assert SC.numbered_records(parsed, m, ["claim_id"]).count() == 3
    assert [tuple(r) for r in SC.malformed_records(parsed, m).collect()] == [
        ("broken.parquet", "not a readable Parquet file: broken.parquet")
    ]
