"""Models over bids: win probability, expected price, supplier segments.

Features are DataFrame expressions and training uses Spark MLlib, so both
feature building and fitting are distributed. Tenders whose id is divisible
by five are held out from training and used to measure accuracy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.expressions import COLONES
from procurelake.operators.ordered import rank_within
from procurelake.plans.competition import bid_line_values
from procurelake.plans.quality import is_eligible
from procurelake.session import materialize
from procurelake.sources.tables import RawFeeds

HOLDOUT_MODULUS = 5
SEGMENTS = 8
SEED = 17


def held_out(col: str = "nro_sicop") -> F.Column:
    return (F.pmod(F.col(col), F.lit(HOLDOUT_MODULUS)) == 0)


def with_mean_of_other_folds(rows: DataFrame, keys: list[str], value: str, name: str,
                             counted: str | Column = "true") -> DataFrame:
    """``rows`` with the mean ``value`` of their key over the ``counted`` rows of all other folds.

    As nothing of a row's own ``fold`` is in it, a model can't work the row's value out
    of it. NULL where no other fold knows the key.
    """
    parts = rows.where(counted).groupBy(*keys, "fold").agg(F.sum(value).alias("_s"), F.count(value).alias("_n"))
    whole = parts.groupBy(*keys).agg(F.sum("_s").alias("_all"), F.sum("_n").alias("_count"), F.map_from_entries(
        F.collect_list(F.struct("fold", F.struct("_s", "_n")))).alias("_parts"))
    own = F.try_element_at("_parts", F.col("fold"))
    others = F.try_divide(F.col("_all") - F.coalesce(own["_s"], F.lit(0.0)),
                          F.col("_count") - F.coalesce(own["_n"], F.lit(0)))
    return rows.join(whole, keys, "left").withColumn(name, others).drop("_all", "_count", "_parts")


def award_winner_model(feeds: RawFeeds) -> DataFrame:
    """Score every bid line with the probability that it wins its line.

    Features: the bid's colones value relative to the cheapest eligible bid
    on the line, its rank on the line, the number of bids, and whether the
    bid is eligible. Labels (from award lines) are used only for training.
    """
    keys = ["nro_oferta", "nro_sicop", "nro_linea"]
    values = (bid_line_values(feeds, repeats=True).where(F.col("nro_linea").isNotNull())
              .groupBy(*keys).agg(F.min("value_crc").alias("value")))
    eligible = (feeds.ofertas.select("nro_oferta", is_eligible().alias("eligible"))
                .groupBy("nro_oferta").agg(F.max("eligible").alias("eligible")))
    ex = values.join(eligible, "nro_oferta", "left").withColumn(
        "eligible", F.coalesce("eligible", F.lit(False)))
    line = ["nro_sicop", "nro_linea"]
    # Bids without a value come last and get no rank.
    ranked = rank_within(ex.withColumn("_order", F.struct(F.col("value").isNull(), "value")),
                         line, "_order", "price_rank", size_col="n_bids") \
        .withColumn("price_rank", F.when(F.col("value").isNotNull(), F.col("price_rank")))
    line_stats = ranked.groupBy(*line).agg(
        F.min(F.when(F.col("eligible"), F.col("value"))).alias("best_eligible"))
    winners = (feeds.lineasadjudicadas.select("nro_oferta", "nro_linea").distinct()
               .withColumn("label", F.lit(1)))
    rel = F.try_divide("value", "best_eligible")
    feats = (ranked.join(line_stats, line)
             .join(winners, ["nro_oferta", "nro_linea"], "left")
             .select(*keys, F.coalesce("label", F.lit(0)).alias("label"),
                     held_out().alias("held_out"),
                     F.coalesce(F.log(rel), F.lit(5.0)).alias("f_rel"),
                     (F.col("value") == F.col("best_eligible")).cast("double").alias("f_best_el"),
                     F.coalesce(1.0 / F.col("price_rank"), F.lit(0.0)).alias("f_rank"),
                     F.log1p("n_bids").alias("f_n"),
                     F.col("eligible").cast("double").alias("f_eligible"),
                     F.col("value").isNull().cast("double").alias("f_novalue")))
    # Training and scoring pass over the features several times.
    feats = materialize(feats.fillna(0.0, ["f_best_el"]), "bid-features")
    cols = ["f_rel", "f_best_el", "f_rank", "f_n", "f_eligible", "f_novalue"]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(*keys, F.col("label").cast("int").alias("label"), "held_out",
                         vector_to_array("probability")[1].alias("p"))


def bid_price_model(feeds: RawFeeds) -> DataFrame:
    """Predict the log unit price of each colones bid line from its requested
    line (estimated price, quantity), its product's typical training price
    and its tender."""
    rows = (feeds.lineasofertadas.distinct()
            .where((F.col("tipo_moneda") == COLONES) & (F.col("precio_unitario_ofertado") > 0))
            .withColumn("actual", F.log("precio_unitario_ofertado"))
            .withColumn("held_out", held_out()))
    est = (feeds.lineasproc.where(F.col("precio_unitario_estimado") > 0)
           .groupBy("nro_sicop", F.col("numero_linea").alias("nro_linea"))
           .agg(F.avg(F.log("precio_unitario_estimado")).alias("log_est"),
                F.avg(F.log1p("cantidad_solicitada")).alias("log_req")))
    # Folds of whole tenders; the held-out fold takes no part in any average.
    rows = rows.withColumn("fold", F.pmod("nro_sicop", F.lit(HOLDOUT_MODULUS)))
    rows = with_mean_of_other_folds(rows, ["codigo_producto"], "actual", "log_prod", ~F.col("held_out"))
    feats = (rows.join(est, ["nro_sicop", "nro_linea"], "left")
             .select("nro_oferta", "nro_sicop", "nro_linea", "held_out", "actual",
                     F.coalesce("log_est", "log_prod", F.lit(0.0)).alias("f_est"),
                     F.col("log_est").isNull().cast("double").alias("f_no_est"),
                     F.coalesce("log_prod", "log_est", F.lit(0.0)).alias("f_prod"),
                     F.coalesce(F.log1p("cantidad_ofertada"), F.lit(0.0)).alias("f_qty"),
                     F.coalesce("log_req", F.lit(0.0)).alias("f_req")))
    cols = ["f_est", "f_no_est", "f_prod", "f_qty", "f_req"]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = GBTRegressor(labelCol="actual", maxIter=40, maxDepth=5, seed=SEED) \
        .fit(data.where(~F.col("held_out")))
    return model.transform(data).select("nro_oferta", "nro_sicop", "nro_linea", "held_out",
                                        "actual", F.col("prediction").alias("predicted"))


def settled_segments(rows: DataFrame, columns: list[str], centres: dict[int, list[float]]) -> DataFrame:
    """``rows`` with the ``segment`` whose mean is nearest to them.

    Starts from the given centres and moves them to their members' means until no row
    changes its segment, however many rounds that takes; every round brings the rows
    closer to their centres, so it ends.
    """
    def nearest() -> Column:
        return F.array_min(F.array(*(F.struct(
            reduce(Column.__add__, (F.pow(F.col(c) - F.lit(float(x)), 2) for c, x in zip(columns, at, strict=True))),
            F.lit(i).alias("segment")) for i, at in centres.items())))["segment"]

    while True:
        assigned = materialize(rows.withColumn("segment", nearest()), "segments")
        means = assigned.groupBy("segment").agg(*(F.avg(c) for c in columns)).collect()
        centres = {segment: at for segment, *at in sorted(means)}
        if not centres or not assigned.where(nearest() != F.col("segment")).count():
            return assigned


def supplier_segments(feeds: RawFeeds, k: int = SEGMENTS, rounds: int = 100) -> DataFrame:
    """Cluster suppliers into k segments by standardized bidding profile:
    tenders bid, bid lines, and share of bids that won. ``rounds`` of k-means come
    first; suppliers that are not in the nearest segment by then move on until all are."""
    o = feeds.ofertas.where(F.col("cedula_proveedor").isNotNull())
    bids = o.select("cedula_proveedor", "nro_oferta", "nro_sicop").distinct()
    lines = (feeds.lineasofertadas.select("nro_oferta", "nro_sicop", "nro_linea").distinct()
             .join(bids.select("nro_oferta", "nro_sicop", "cedula_proveedor").distinct(),
                   ["nro_oferta", "nro_sicop"])
             .groupBy("cedula_proveedor").agg(F.count(F.lit(1)).alias("n_lines")))
    won = (feeds.lineasadjudicadas.where(F.col("nro_oferta").isNotNull())
           .select("nro_oferta").distinct().withColumn("_won", F.lit(1)))
    per_bid = bids.select("cedula_proveedor", "nro_oferta").distinct() \
        .join(won, "nro_oferta", "left")
    prof = (bids.groupBy("cedula_proveedor").agg(F.countDistinct("nro_sicop").alias("n_tenders"))
            .join(per_bid.groupBy("cedula_proveedor")
                  .agg((F.count("_won") / F.count(F.lit(1))).alias("win_share")), "cedula_proveedor")
            .join(lines, "cedula_proveedor", "left")
            .select("cedula_proveedor", F.log1p("n_tenders").alias("r1"),
                    F.log1p(F.coalesce("n_lines", F.lit(0))).alias("r2"),
                    F.col("win_share").alias("r3")))
    stats = prof.agg(*[F.avg(c).alias(f"m{c}") for c in ["r1", "r2", "r3"]],
                     *[F.stddev_pop(c).alias(f"s{c}") for c in ["r1", "r2", "r3"]]).first()
    std = prof.select("cedula_proveedor", *[
        ((F.col(c) - stats[f"m{c}"]) / (stats[f"s{c}"] or 1.0)).alias(f"x{i}")
        for i, c in enumerate(["r1", "r2", "r3"], start=1)])
    std = materialize(std, "profiles")
    data = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(std)
    model = KMeans(k=k, seed=SEED, maxIter=rounds, tol=0.0).fit(data)
    assigned = settled_segments(std, ["x1", "x2", "x3"], dict(enumerate(model.clusterCenters())))
    centroids = assigned.groupBy("segment").agg(*[F.avg(f"x{i}").alias(f"c{i}")
                                                  for i in (1, 2, 3)])
    return assigned.join(centroids, "segment").select(
        "cedula_proveedor", "x1", "x2", "x3", "segment", "c1", "c2", "c3")
