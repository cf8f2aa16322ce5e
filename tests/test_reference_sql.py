"""Reports against the SQL stored beside their code, on two samples.

The SQL states each report's rows joined in the order that defines them,
independent of the reordered Spark plans; rows are compared as multisets.
"""

from __future__ import annotations

import pytest

from salesflow import jobs
from tests.support import PACKAGE_DIR, data_dir, diff_rows, duck, duck_rows, spark_rows, sql_for

REPORTS = sorted(
    p.stem for p in PACKAGE_DIR.rglob("*.sql") if hasattr(jobs, p.stem)
)
SAMPLES = ["sf0.01", "odd"]
_connections: dict[str, object] = {}


def _con(sample: str):
    if sample not in _connections:
        _connections[sample] = duck(data_dir(sample))
    return _connections[sample]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, report, sample):
    root = data_dir(sample)
    df = getattr(jobs, report)(spark, root)
    cols, want = duck_rows(_con(sample), sql_for(report))
    assert df.columns == cols
    problem = diff_rows(spark_rows(df), want)
    assert not problem, problem
