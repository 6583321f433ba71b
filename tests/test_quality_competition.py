"""Data-quality and competition reports against reference SQL or brute force."""

import unicodedata

import pytest

from procurelake.plans import build
from procurelake.plans import competition as C
from procurelake.plans import quality as Q
from procurelake.sources.tables import RawFeeds
from tests.oracle import assert_same, duck

QUALITY = {
    "feed_row_counts": Q.FEED_ROW_COUNTS_SQL,
    "duplicate_rows_report": Q.DUPLICATE_ROWS_REPORT_SQL,
    "orphan_references": Q.ORPHAN_REFERENCES_SQL,
    "currency_token_audit": Q.CURRENCY_TOKEN_AUDIT_SQL,
    "exchange_rate_anomalies": Q.EXCHANGE_RATE_ANOMALIES_SQL,
    "representative_dates_check": Q.REPRESENTATIVE_DATES_CHECK_SQL,
    "bids_after_close": Q.BIDS_AFTER_CLOSE_SQL,
    "awards_to_ineligible_bids": Q.AWARDS_TO_INELIGIBLE_BIDS_SQL,
    "awards_without_bid_line": Q.AWARDS_WITHOUT_BID_LINE_SQL,
    "rescued_values_report": Q.RESCUED_VALUES_REPORT_SQL,
    "tender_milestone_check": Q.TENDER_MILESTONE_CHECK_SQL,
}
COMPETITION = {
    "bids_per_line": C.BIDS_PER_LINE_SQL,
    "single_bid_tenders": C.SINGLE_BID_TENDERS_SQL,
    "awards_not_lowest_bid": C.AWARDS_NOT_LOWEST_BID_SQL,
    "bid_price_dispersion": C.BID_PRICE_DISPERSION_SQL,
    "bid_rank_per_line": C.BID_RANK_PER_LINE_SQL,
    "split_purchase_candidates": C.SPLIT_PURCHASE_CANDIDATES_SQL,
    "officials_workload": C.OFFICIALS_WORKLOAD_SQL,
    "supplier_activity": C.SUPPLIER_ACTIVITY_SQL,
    "supplier_activity_span": C.SUPPLIER_ACTIVITY_SPAN_SQL,
}


@pytest.mark.parametrize("name", list(QUALITY))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_report(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(getattr(Q, name)(RawFeeds(spark, source)), duck(source), QUALITY[name])


@pytest.mark.parametrize("name", list(COMPETITION))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_competition_report(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(getattr(C, name)(RawFeeds(spark, source)), duck(source), COMPETITION[name])


def test_tender_officials_flat(spark, sf001):
    feeds = RawFeeds(spark, sf001)
    flat = C.tender_officials_flat(build.tenders_plan(feeds))
    assert_same(flat, duck(sf001), C.TENDER_OFFICIALS_FLAT_SQL)


def test_null_profile_matches_pandas(spark, odd):
    import pandas as pd
    feeds = RawFeeds(spark, odd)
    got = {(r.feed, r.column): (r.rows, r.nulls, r.distinct_values)
           for r in Q.null_profile(feeds).collect()}
    for name in ["ofertas", "sector_institucional"]:
        pdf = pd.read_parquet(f"{odd}/{name}.parquet")
        for c in pdf.columns:
            s = pdf[c]
            assert got[(name, c)] == (len(s), int(s.isna().sum()), int(s.dropna().nunique())), c


def _fold(text):
    d = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in d if not unicodedata.combining(ch)).lower()


def test_search_tender_text_brute_force(spark, sf001):
    import re

    import pandas as pd
    words = ("mantenimiento", "ascensor")
    got = {r.nro_sicop for r in C.search_tender_text(RawFeeds(spark, sf001), words).collect()}
    pdf = pd.read_parquet(f"{sf001}/procedimientos.parquet")
    want = set()
    for sicop, text in zip(pdf.nro_sicop, pdf.descripcion):
        if text is None:
            continue
        tokens = set(re.split(r"[^\w]|_", _fold(text)))
        if all(w in tokens for w in words):
            want.add(int(sicop))
    assert got == want and got


def test_search_ignores_case_and_accents(spark):
    from types import SimpleNamespace
    # Made-up descriptions for the test.
    df = spark.createDataFrame(
        [(1, 10, "MANTENIMIENTO de ASCENSÓR"), (2, 10, "mantenimiento-ascensores"),
         (3, 11, None), (4, 12, "ascensor\tmantenimiento.")],
        "nro_sicop long, cedula_institucion long, descripcion string")
    got = {r.nro_sicop for r in C.search_tender_text(SimpleNamespace(procedimientos=df)).collect()}
    assert got == {1, 4}


def test_institution_name_variants(spark):
    from types import SimpleNamespace
    # Made-up institution names for the test.
    df = spark.createDataFrame(
        [(1, "Municipalidad de  Limón"), (2, "municipalidad de limon "), (3, "Otra"),
         (4, "Otra"), (5, "Única"), (5, "Única")],
        "cedula long, nombre_institucion string")
    rows = Q.institution_name_variants(SimpleNamespace(sector_institucional=df)).collect()
    got = {r.normalized: (r.names, r.cedulas) for r in rows}
    assert got == {
        "municipalidad de limon": (["Municipalidad de  Limón", "municipalidad de limon "], [1, 2]),
        "otra": (["Otra"], [3, 4]),
    }
