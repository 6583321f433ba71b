"""Prices that were made wrong are flagged, and hardly any other."""

import pytest
from pyspark.sql import functions as F

from procurelake.plans.anomalies import price_anomaly_model
from procurelake.sources.tables import RawFeeds


@pytest.fixture(scope="module")
def planted(spark, sf01, tmp_path_factory):
    """The feeds with one bid line in about fifty made ten times dearer or cheaper."""
    folder, feeds = str(tmp_path_factory.mktemp("feeds")), RawFeeds(spark, sf01)
    draw = F.pmod(F.xxhash64("nro_oferta", "nro_linea"), F.lit(100))
    factor = F.when(draw == 0, 10.0).when(draw == 1, 0.1).otherwise(1.0)
    (feeds.lineasofertadas.withColumn("precio_unitario_ofertado", F.col("precio_unitario_ofertado") * factor)
     .write.parquet(f"{folder}/lineasofertadas.parquet"))
    feeds.lineasproc.write.parquet(f"{folder}/lineasproc.parquet")
    return price_anomaly_model(RawFeeds(spark, folder)).withColumn("factor", factor).toPandas()


def test_planted_prices_are_found(planted):
    assert planted[planted.factor == 10].anomalous.mean() >= 0.9
    assert planted[planted.factor == 0.1].anomalous.mean() >= 0.9
    assert planted[planted.factor == 1].anomalous.mean() <= 0.01


def test_every_bid_line_is_returned(spark, odd, sf001):
    for folder in (odd, sf001):
        feeds = RawFeeds(spark, folder)
        got = price_anomaly_model(feeds).toPandas()
        assert len(got) == feeds.lineasofertadas.distinct().count()
        assert (got.score.isna() == got.precio_crc.isna()).all()
