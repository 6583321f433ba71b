"""Price index, repaired rates, tender records, participation and pseudonyms."""

import hashlib
import hmac
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from procurelake.operators.ordered import nearest_known
from procurelake.plans import competition, people, prices, records
from procurelake.session import lake_root
from procurelake.sources.tables import RawFeeds, latest_version
from tests.oracle import assert_same, duck

CASES = {
    "procurement_price_index": (prices.procurement_price_index, prices.PROCUREMENT_PRICE_INDEX_SQL),
    "repair_exchange_rates": (prices.repair_exchange_rates, prices.REPAIR_EXCHANGE_RATES_SQL),
    "procurement_event_log": (records.procurement_event_log, records.PROCUREMENT_EVENT_LOG_SQL),
    "tender_records": (records.publish_tender_records, records.TENDER_RECORDS_SQL),
    "small_firm_participation": (competition.small_firm_participation, competition.SMALL_FIRM_PARTICIPATION_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    report, sql = CASES[name]
    found = report(RawFeeds(spark, source))
    assert found.count() > 0
    assert_same(found, duck(source), sql)


def test_records_are_json_lines_with_nulls(spark, sf001):
    records.publish_tender_records(RawFeeds(spark, sf001))
    lines = spark.read.text(latest_version(spark, f"{lake_root(spark)}/exports/tender_records")).collect()
    parsed = [json.loads(r.value) for r in lines]
    assert any(p["comprador"]["sector"] is None for p in parsed) and all(len(p) == 8 for p in parsed)


def test_gaps_take_the_nearest_earlier_value_or_the_first(spark):
    rows = [(1, None), (2, None), (3, 5.0), (5, None), (6, 7.0), (9, None)]
    frame = spark.createDataFrame(rows, "day int, rate double")
    assert [r.rate for r in nearest_known(frame, "day", "rate").orderBy("day").collect()] == [5, 5, 5, 5, 7, 7]
    unknown = nearest_known(frame.withColumn("rate", F.lit(None).cast("double")), "day", "rate")
    assert {r.rate for r in unknown.collect()} == {None}


def test_pseudonyms_link_people_and_depend_on_the_key(spark):
    # People made up for the test.
    officials = spark.createDataFrame([(1, "Ana", 111, "buyer"), (1, "Ana", 111, "buyer"), (2, "Eva", None, None)],
                                      "nro_sicop long, nombre_funcionario string, cedula_funcionario long, rol string")
    agents = spark.createDataFrame([(9, 111, "A. N. A.", "legal"), (9, 222, "Leo", "legal")],
                                   "cedula_proveedor long, cedula_representante long, nombre_representante string,"
                                   " tipo_representante string")
    tables = {"funcionariorol": officials, "representantes": agents}
    found = {}
    for key in ("one", "one", "two", "k" * 100):
        feeds = SimpleNamespace(get=tables.__getitem__)
        rows = people.publish_pseudonymized_people(feeds, key, env="people").collect()
        digest = {i: hmac.new(key.encode(), str(i).encode(), hashlib.sha256).hexdigest() for i in (111, 222)}
        assert sorted(map(tuple, rows), key=str) == sorted([
            ("funcionariorol", 1, "buyer", digest[111]), ("funcionariorol", 1, "buyer", digest[111]),
            ("funcionariorol", 2, None, None), ("representantes", 9, "legal", digest[111]),
            ("representantes", 9, "legal", digest[222])], key=str)
        found[key] = {r.persona for r in rows} - {None}
    assert not found["one"] & found["two"]
