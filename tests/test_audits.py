"""Each audit against an SQL statement of the same result, on small tables with nulls and repeated keys."""

import datetime

import duckdb
import pytest

from sluice.audit import bronze as B
from sluice.plans import reports as R
from sluice.plans import typed as T
TABLES = ["landed_files", "file_ledger", "bronze_insurance", "quarantine_insurance", "job_configs"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_column_profile_is_close(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    prof = {(r["month"], r["column_name"]): r for r in R.column_profile_approx(spark, folder).collect()}
    con = duckdb.connect()
    t = f"'{folder}/bronze_insurance.parquet'"
    for col in B.PROFILE_COLUMNS:
        for month, n, nulls, d, ml in con.execute(
            f"SELECT date_trunc('month', _ingestion_date)::DATE, count(*), count(*) - count({col}), "
            f"count(DISTINCT {col}), max(length({col})) FROM {t} GROUP BY 1"
        ).fetchall():
            r = prof[(month, col)]
            assert (r["rows"], r["nulls"], r["max_length"]) == (n, nulls, ml)
            assert abs(r["distinct_approx"] - d) <= max(1, 0.05 * d)


def test_file_size_quantiles_are_present_sizes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    rows = R.file_size_quantiles(spark, folder).collect()
    for r in rows:
        sizes = sorted(
            x[0]
            for x in con.execute(
                f"SELECT octet_length(arg_max(content, (arrived_at, file_id))) FROM '{folder}/landed_files.parquet' "
                f"WHERE landing_uri = ? GROUP BY rel_path",
                [r["landing_uri"]],
            ).fetchall()
        )
        assert r["files"] == len(sizes) and r["max_bytes"] == sizes[-1] and r["total_bytes"] == sum(sizes)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in sizes
