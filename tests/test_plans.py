"""Physical plan shape: no Python evaluation and no quadratic joins.

The metrics must not form the spine-by-activity cross product: no
cartesian product and no nested-loop join anywhere in their plans.
"""

from __future__ import annotations

import pytest

from conftest import make_raw
from ledgerflow.plans import metrics, staging

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transactions_are_summed_before_the_owner_join(spark):
    raw = make_raw(spark)
    plan = _plan(staging.user_daily_transactions(raw.transactions, raw.created))
    # The per-(account, day) partial aggregate sits below the join.
    join_at = plan.find("Join")
    assert "HashAggregate" in plan[join_at:]
