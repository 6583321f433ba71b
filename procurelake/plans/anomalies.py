"""Bid lines whose price is far from what such lines cost.

The normal price is learned in logarithms, so errors are ratios: from the buyer's
estimate for the requested line, the usual price of the product in other tenders and
the quantity. Each tender's prices are judged by a model that was fitted without them.
How far is too far depends on how much the errors scatter for the same product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.plans.models import with_mean_of_other_folds
from procurelake.session import materialize
from procurelake.sources.tables import RawFeeds

FOLDS = 4
FURTHEST = 6.0        # scatters from the usual error beyond which a price is anomalous
FEWEST_LINES = 30     # products with fewer bid lines share the scatter of all of them
SCATTER = 1.4826      # median distance from the median, as a standard deviation
LEAST_SCATTER = 0.02  # nobody prices more exactly than to 2 %
FEATURES = ["by_estimate", "by_product", "quantity", "no_estimate", "no_product"]


def log_colones(price: str) -> Column:
    """Logarithm of a price in colones, by the line's own rate; NULL without a positive price and rate."""
    value = F.col(price) * F.col("tipo_cambio_crc")
    return F.when((F.col(price) > 0) & (F.col("tipo_cambio_crc") > 0), F.log(value))


def expected_prices(lines: DataFrame) -> DataFrame:
    """``lines`` with ``expected``, the log price that models of the other folds give them.

    Needs ``fold``, ``price`` (log, not NULL) and the features. Errors beyond the usual count
    linearly in the fit (Huber loss), so anomalous prices hardly bend the model. A fold
    without others to learn from gets its own estimate or product price instead.
    """
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lines)
    folds = [r.fold for r in lines.select("fold").distinct().collect()]
    if len(folds) < 2:
        return lines.withColumn("expected", F.greatest("by_estimate", "by_product"))
    parts = []
    for fold in folds:
        model = LinearRegression(labelCol="price", predictionCol="expected", loss="huber", regParam=1e-4).fit(
            data.where(F.col("fold") != fold))
        parts.append(model.transform(data.where(F.col("fold") == fold)).drop("features"))
    return reduce(DataFrame.unionAll, parts)


def _usual(errors: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Median per key from a sketch of bounded size, however many lines a product has."""
    return errors.groupBy(*keys).agg(F.percentile_approx(value, 0.5, 10_000).alias(name), F.count("*").alias("lines"))


def price_anomaly_model(feeds: RawFeeds) -> DataFrame:
    """Every bid line with its price and expected price in colones, and whether it is anomalous.

    ``score`` is the price's distance from the expected one in scatters of its product:
    above 0 too dear, below 0 too cheap. Lines without a price or exchange rate above 0
    can't be judged: their ``score`` and ``anomalous`` are NULL.
    """
    line = ["nro_sicop", "nro_linea"]
    bids = (feeds.lineasofertadas.distinct().withColumn("price", log_colones("precio_unitario_ofertado"))
            .select("nro_oferta", *line, "codigo_producto", "cantidad_ofertada", "price",
                    F.pmod(F.xxhash64("nro_sicop"), F.lit(FOLDS)).alias("fold")))
    estimates = (feeds.lineasproc.withColumn("estimate", log_colones("precio_unitario_estimado"))
                 .groupBy("nro_sicop", F.col("numero_linea").alias("nro_linea"))
                 .agg(F.avg("estimate").alias("estimate")))
    priced = with_mean_of_other_folds(bids.where("price is not null"), ["codigo_producto"], "price", "usual")
    lines = materialize(priced.join(estimates, line, "left").select(
        "nro_oferta", *line, "codigo_producto", "fold", "price",
        F.coalesce("estimate", "usual", F.lit(0.0)).alias("by_estimate"),
        F.coalesce("usual", "estimate", F.lit(0.0)).alias("by_product"),
        F.coalesce(F.log1p(F.greatest("cantidad_ofertada", F.lit(0))), F.lit(0.0)).alias("quantity"),
        F.col("estimate").isNull().cast("double").alias("no_estimate"),
        F.col("usual").isNull().cast("double").alias("no_product")), "priced")

    # Prices guessed without the buyer's estimate scatter more, so they have their own limits.
    errors = materialize(expected_prices(lines).withColumn("error", F.col("price") - F.col("expected")), "errors")
    known, product = ["no_estimate", "no_product"], ["codigo_producto", "no_estimate", "no_product"]
    centred = errors.join(F.broadcast(_usual(errors, known, "error", "centre").drop("lines")), known).withColumn(
        "off", F.abs(F.col("error") - F.col("centre")))
    overall = _usual(centred, known, "off", "all_off").drop("lines")
    own = _usual(centred, product, "off", "own_off").where(F.col("lines") >= FEWEST_LINES).drop("lines")
    scatter = F.greatest(SCATTER * F.coalesce("own_off", "all_off"), F.lit(LEAST_SCATTER))
    judged = (centred.join(F.broadcast(overall), known).join(own, product, "left")
              .withColumn("score", (F.col("error") - F.col("centre")) / scatter)
              .select("nro_oferta", *line, "codigo_producto", F.exp("price").alias("precio_crc"),
                      F.exp("expected").alias("esperado_crc"), "score",
                      (F.abs("score") > FURTHEST).alias("anomalous")))
    unpriced = bids.where("price is null").select("nro_oferta", *line, "codigo_producto")
    return judged.unionByName(unpriced, allowMissingColumns=True)
