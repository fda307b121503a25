"""Compare every job that has a SQL equivalent with its reference query, using tables with added edge-case rows."""

import pytest

from panelhouse import jobs
from panelhouse.plans.load import sql as load_sql
from panelhouse.plans.reports import sql as reports_sql
from panelhouse.plans.runs import sql as runs_sql
from panelhouse.plans.segments import sql as segments_sql
from panelhouse.plans.sheets import sql as sheets_sql
from panelhouse.streaming import sql as streaming_sql
from tests.comparison import assert_tables_equal, run_sql

JOB_SQL = {
    name: getattr(module, name.upper())
    for module in (
        load_sql,
        runs_sql,
        reports_sql,
        sheets_sql,
        segments_sql,
        streaming_sql,
    )
    for name in jobs.__all__
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_reference_sql(spark, odd_source, name):
    assert_tables_equal(
        getattr(jobs, name)(spark, odd_source), run_sql(JOB_SQL[name], odd_source)
    )
