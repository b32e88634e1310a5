"""Every job that has reference SQL returns exactly the rows the SQL returns.

Runs on the smallest scale and on the deliberately dirty copy of the tables
(nulls, repeated rows, repeated keys).
"""

import os

import pytest

from sunlit.plans import cleaning_jobs, model_jobs, stream_jobs
from sunlit.plans.reference_sql import reference_sql, reference_sql_names
from sunlit.sources import uploads

from compare import assert_same_rows, duckdb_result

MODULES = [cleaning_jobs, uploads, stream_jobs, model_jobs]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    expected = duckdb_result(folder, reference_sql(name))
    assert_same_rows(_job(name)(spark, folder), expected)
