"""Every job that has reference SQL returns the same rows as that SQL, on two folders."""

import pytest

from ledgerspark.plans import operations, reports, storage
from ledgerspark.plans.sql import names, reference_sql
from tests.conftest import duck
from tests.frames import assert_same


def job(name):
    for mod in (reports, operations, storage):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", names())
def test_small(spark, small, name):
    assert_same(job(name)(spark, small), duck(small), reference_sql(name), name)


@pytest.mark.parametrize("name", names())
def test_odd_rows(spark, odd, name):
    assert_same(job(name)(spark, odd), duck(odd), reference_sql(name), name)
