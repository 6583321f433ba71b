"""Conformed and reporting tables against their reference SQL."""

import pytest

from procurelake.plans import build
from procurelake.plans import warehouse as W
from procurelake.sources.tables import RawFeeds
from tests.oracle import assert_same, duck

CASES = {
    "tenders": W.TENDERS_SQL,
    "catalog_items": W.CATALOG_ITEMS_SQL,
    "tender_lines": W.TENDER_LINES_SQL,
    "bid_lines": W.BID_LINES_SQL,
    "consortium_members": W.CONSORTIUM_MEMBERS_SQL,
    "award_lines": W.AWARD_LINES_SQL,
    "line_summary": W.LINE_SUMMARY_SQL,
    "amount_ledger": W.AMOUNT_LEDGER_SQL,
    "awarded_lines_report": W.AWARDED_LINES_REPORT_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    _, plan = build.PLANS[name]
    assert_same(plan(RawFeeds(spark, source)), duck(source), CASES[name])
