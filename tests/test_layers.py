"""Refreshes of the typed table, and order lines against a plain Python reading."""

import json

from sluice.operators import orders as O
from sluice.plans import reports as R
from sluice.plans import typed as T


def test_typed_refresh_adds_only_newly_committed_files(spark, tmp_root):
    row = "age string, sex string, bmi string, children string, smoker string, region string, charges string, "
    bronze = spark.createDataFrame(
        [
            ("34", "female", "-1.5e1", "+2", "yes", "x", None, "a", "u1"),
            ("34", "female", "-1.5e1", "+2", "yes", "x", None, "a", "u1"),
            (" 34", "male", "1.", "99999999999999999999", "Yes", "x", "1e999", "a", "u2"),
            ("1\n", None, "1", "1", "no", None, "2", "b", "u3"),
            ("1", None, "1", "1", "no", None, "2", "b", "u4"),
        ],
        row + "_source_file_hash string, _source_row_uuid string",
    ).selectExpr("*", "DATE'2026-01-01' AS _ingestion_date")
    ledger = spark.createDataFrame(
        [("a", "bronze_loaded", None), ("b", "failed", None)], "content_hash string, status string, table_name string"
    )
    ids = lambda part: sorted(r["_source_row_uuid"] for r in T.read_rows(spark, tmp_root, part).collect())
    T.refresh(spark, bronze, ledger, tmp_root)
    assert (ids("rows"), ids("rejected")) == (["u1"], ["u2"])
    assert T.read_rows(spark, tmp_root, "rejected").first()["misfits"] == ["age", "bmi", "children", "smoker", "charges"]
    T.refresh(spark, bronze, ledger, tmp_root)
    assert ids("rows") == ["u1"]
    T.refresh(spark, bronze, ledger.replace("failed", "bronze_loaded", "status"), tmp_root)
    assert (ids("rows"), ids("rejected")) == (["u1", "u4"], ["u2", "u3"])


def test_order_lines_match_a_plain_reading(spark, data_dir):
    landed = R.table(spark, f"{data_dir}/sf0.01", "landed_files")
    latest = {}
    for r in landed.filter("landing_uri LIKE '%/orders/'").orderBy("arrived_at", "file_id").collect():
        latest[r["rel_path"]] = bytes(r["content"])
    want, seen = [], set()
    for path, content in sorted(latest.items()):
        if not content or content in seen or path.split("/")[-1][0] in "._":
            continue
        seen.add(content)
        try:
            orders = json.loads(content.decode("utf-8-sig"), parse_int=str)
        except ValueError:
            continue
        for n, o in enumerate(orders if isinstance(orders, list) else [orders]):
            for k, i in enumerate(o.get("items") or []):
                want.append((path, n, k, o.get("order_id"), o.get("customer_id"), i.get("sku"), int(i["qty"]), float(i["price"])))
    assert want
    assert sorted(map(tuple, R.order_lines(spark, f"{data_dir}/sf0.01").collect()), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def test_documents_that_do_not_parse_are_told_apart(spark):
    # Broken on purpose: a truncated document and one with text behind its value.
    texts = ['{"order_id": 1.50, "items": [{"sku": "a", "qty": 2, "price": 1}]}', '[{"order_id": 1', '{"order_id": 1} x', "[]"]
    landed = spark.createDataFrame([("s3a://b/orders/", f"{i}.json", bytearray(t.encode()), i) for i, t in enumerate(texts)], "landing_uri string, rel_path string, content binary, file_id long")
    documents = O.order_documents(landed.selectExpr("*", "TIMESTAMP'2026-01-01' AS arrived_at"), "/orders/")
    assert {r["rel_path"] for r in documents.filter("orders IS NULL").collect()} == {"1.json", "2.json"}
    assert [tuple(r) for r in O.order_lines(documents).collect()] == [("0.json", 0, 0, "1.50", None, "a", 2, 1.0)]
