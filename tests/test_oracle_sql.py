"""Topic audits against their DuckDB statements."""

import duckdb
import pytest

from thermoflow.operators import quality as Q
from thermoflow.plans import audits as A

CASES = [
    ("offset_gap_report", A.offset_gap_report, Q.OFFSET_GAPS_SQL, ["partition_id", "after_offset"]),
    ("duplicate_record_report", A.duplicate_record_report, Q.DUPLICATE_RECORDS_SQL, ["partition_id", "first_offset"]),
    ("late_record_report", A.late_record_report, Q.LATE_RECORDS_SQL, ["partition_id", "msg_offset"]),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, which, name, job, sql, key):
    tables_dir = f"{data_root}/{which}"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW weather_data AS SELECT * FROM read_parquet('{tables_dir}/weather_data.parquet')")
    expected = con.sql(sql).df()
    got = job(spark, tables_dir).toPandas()
    assert sorted(got.columns) == sorted(expected.columns)
    assert len(got) == len(expected)
    cols = [c for c in got.columns if c not in ("msg_ts", "msg_key", "msg_value")]
    g = got.sort_values(key)[cols].reset_index(drop=True)
    e = expected.sort_values(key)[cols].reset_index(drop=True)
    assert (g.astype("int64") == e.astype("int64")).all().all()
