import re

import pytest

from patronage.llm import scratch


@pytest.fixture
def assert_native(monkeypatch):
    """Check that no final or materialized intermediate plan uses Python UDFs, Cartesian or nested loop joins."""
    intermediate_plans = []
    original_materialize = scratch.materialize

    def capture_plan(df, purpose):
        intermediate_plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_materialize(df, purpose)

    def check_plans(result):
        for plan in [
            *intermediate_plans,
            result._jdf.queryExecution().executedPlan().toString(),
        ]:
            assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(scratch, "materialize", capture_plan)
    return check_plans
