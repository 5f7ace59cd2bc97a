"""Every job against its reference SQL on the small tables full of NULLs, repeats and odd rows."""

import os

import pytest

from tests.oracle import assert_same
from tests.test_oracle import CASES


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables beside the scaled ones")
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
