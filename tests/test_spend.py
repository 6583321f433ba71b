"""Spend and award reports against their reference SQL."""

import pytest

from procurelake.plans import spend as S
from procurelake.sources.tables import RawFeeds
from tests.oracle import assert_same, duck

CASES = {
    "spend_by_institution": S.SPEND_BY_INSTITUTION_SQL,
    "spend_by_sector_year": S.SPEND_BY_SECTOR_YEAR_SQL,
    "spend_by_item_class": S.SPEND_BY_ITEM_CLASS_SQL,
    "spend_pivot_by_year": S.SPEND_PIVOT_BY_YEAR_SQL,
    "spend_rollup": S.SPEND_ROLLUP_SQL,
    "yoy_spend_growth": S.YOY_SPEND_GROWTH_SQL,
    "running_spend_by_institution": S.RUNNING_SPEND_BY_INSTITUTION_SQL,
    "supplier_concentration": S.SUPPLIER_CONCENTRATION_SQL,
    "top_suppliers_by_award": S.TOP_SUPPLIERS_BY_AWARD_SQL,
    "latest_act_version": S.LATEST_ACT_VERSION_SQL,
    "void_rate_by_institution": S.VOID_RATE_BY_INSTITUTION_SQL,
    "days_to_award": S.DAYS_TO_AWARD_SQL,
    "monthly_award_volume": S.MONTHLY_AWARD_VOLUME_SQL,
    "award_fill_rate": S.AWARD_FILL_RATE_SQL,
    "multi_award_lines": S.MULTI_AWARD_LINES_SQL,
    "award_vs_estimate": S.AWARD_VS_ESTIMATE_SQL,
    "consortium_bid_share": S.CONSORTIUM_BID_SHARE_SQL,
    "price_outliers_by_product": S.PRICE_OUTLIERS_BY_PRODUCT_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    df = getattr(S, name)(RawFeeds(spark, source))
    assert_same(df, duck(source), CASES[name])


def test_benford_shares(spark, sf001):
    rows = S.benford_award_amounts(RawFeeds(spark, sf001)).orderBy("digit").collect()
    assert [r.digit for r in rows] == list(range(1, 10))
    assert abs(sum(r.share for r in rows) - 1) < 1e-9
    assert rows[0].share > rows[8].share
