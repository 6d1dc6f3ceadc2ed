"""Quality assertions: each kind of check must be seen to fail on dirty rows."""

from __future__ import annotations

import tempfile
from dataclasses import replace

from conftest import  rows_of
from ledgerflow.plans import reports


def test_reports(spark, hand_raw):
    from ledgerflow.plans import dimension, staging

    dim = dimension.account_dimension_current(staging.event_history_unique(hand_raw), staging.account_hub(hand_raw.created))
    summary = {(r[0], r[1]): r[2] for r in reports.account_status_summary(dim).collect()}
    assert summary[("retail", "closed")] == 2 and summary[("savings", "closed")] == 1
    closed_activity = rows_of(reports.activity_on_closed_accounts(dim, hand_raw.transactions))
    assert closed_activity == []
    users = {r[0]: r for r in reports.user_account_summary(dim, staging.user_daily_transactions(hand_raw.transactions, hand_raw.created)).collect()}
    assert users["u5"]["accounts"] == 2 and users["u5"]["open_accounts"] == 1 and users["u5"]["total_transactions"] == 6
    assert users["u7"]["total_transactions"] is None
