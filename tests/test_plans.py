"""Physical plans of the ready-made jobs: no Python UDF, no cartesian product, no nested-loop join."""

import contextlib
import inspect
import io

import pytest

from ledgerspark.plans import operations, reports

# Jobs that run Spark actions when called (iterative checkpoints) are checked by their own tests.
EAGER = {"reconcile_groups"}
JOBS = sorted((name, fn) for mod in (reports, operations)
              for name, fn in inspect.getmembers(mod, inspect.isfunction)
              if fn.__module__ == mod.__name__ and name not in EAGER)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_is_jvm_only_and_equi_joined(spark, small, name, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, small).explain()
    plan = out.getvalue()
    assert not [f for f in FORBIDDEN if f in plan], plan
