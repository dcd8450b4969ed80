"""Every batch job with a SQL statement of its result equals that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from thermocast.plans import batch_jobs, batch_sql, file_jobs

from result_checks import assert_same_rows, duck

JOBS = [
    (name, getattr(batch_jobs, name.lower()) if hasattr(batch_jobs, name.lower())
     else getattr(file_jobs, name.lower()), getattr(batch_sql, f"{name}_SQL"))
    for name in sorted(n[:-4] for n in dir(batch_sql) if n.endswith("_SQL") and not n.startswith("_"))
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0].lower() for j in JOBS])
@pytest.mark.parametrize("folder", ["odd"])
def test_job_equals_sql(spark, data_root, folder, name, job, sql):
    tables_dir = f"{data_root}/{folder}"
    got = job(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(got, want)
