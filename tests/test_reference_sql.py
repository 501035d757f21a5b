"""Every query with reference SQL returns the same multiset of rows as DuckDB on the same tables."""

import pytest

from saleslake import jobs
from saleslake.reference_sql import reference_sql
from tests.compare import diff, duck, rows_of
from tests.conftest import data

SQL = reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, dataset):
    folder = data(dataset)
    s_cols, s_rows = rows_of(getattr(jobs, name)(spark, folder))
    d_cols, d_rows = duck(folder, SQL[name])
    assert s_cols == d_cols
    missing, extra = diff(s_rows, d_rows)
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
