"""Order lines from nested order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.audit.landing import latest_versions
from sluice.operators.scan import is_one_json_value, number_text, parse_json

ORDERS = "array<struct<order_id: string, customer_id: string, items: array<struct<sku: string, qty: string, price: string>>>>"


def order_documents(landed: DataFrame, folder: str) -> DataFrame:
    """``rel_path``, ``text`` and ``orders`` of each distinct document in folders whose URI contains ``folder``.

    The latest version of a path counts. Equal files count once, under their first path. Empty and hidden
    files are left out. ``orders`` is null for a document that does not parse: set those aside by it.
    """
    named = landed.filter(F.col("landing_uri").contains(folder) & ~F.col("rel_path").rlike(r"(^|/)[._][^/]*$"))
    latest = latest_versions(named).filter(F.octet_length("content") > 0)
    first = latest.groupBy(F.sha2("content", 256).alias("hash")).agg(F.min("rel_path").alias("rel_path"))
    files = latest.withColumn("hash", F.sha2("content", 256)).join(first, ["hash", "rel_path"], "left_semi").dropDuplicates(["rel_path"])
    text = F.regexp_replace(F.decode("content", "UTF-8"), "^\ufeff", "")
    whole = is_one_json_value(F.col("text")) & F.col("text").rlike(r"^\s*[\[{]")
    return files.select("rel_path", text.alias("text")).withColumn("orders", F.when(whole, parse_json(F.col("text"), ORDERS)))


def order_lines(documents: DataFrame) -> DataFrame:
    """One row per item of each order, with the places of the order in its file and of the item in its order.

    Ids keep every digit of their source text. Orders without items give no row.
    """
    orders = documents.select("rel_path", F.posexplode("orders").alias("order_no", "o"))
    lines = orders.select("rel_path", "order_no", "o", F.posexplode("o.items").alias("line_no", "i"))
    return lines.select(
        "rel_path",
        F.col("order_no").cast("bigint").alias("order_no"),
        F.col("line_no").cast("bigint").alias("line_no"),
        number_text(F.col("o.order_id")).alias("order_id"),
        number_text(F.col("o.customer_id")).alias("customer_id"),
        number_text(F.col("i.sku")).alias("sku"),
        number_text(F.col("i.qty")).try_cast("bigint").alias("qty"),
        number_text(F.col("i.price")).try_cast("double").alias("price"),
    )
