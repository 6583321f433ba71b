"""Approximate summaries and audit sampling.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) are ordinary Spark aggregates with map-side partial steps, so a
hot group costs one small sketch per task, never its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.expressions import COLONES
from procurelake.operators.ordered import rank_within
from procurelake.sources.tables import RawFeeds

DISTINCT_RSD = 0.02          # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000   # quantile sketch: rank error at most n / accuracy
MIN_GROUP_ROWS = 20
FREQUENT_SHARE = 0.01
AUDIT_SHARE = 0.01


def approx_distinct_bidders_by_institution(feeds: RawFeeds) -> DataFrame:
    """Approximate distinct suppliers bidding to each institution."""
    bids = (feeds.ofertas.where(F.col("cedula_proveedor").isNotNull())
            .select("nro_sicop", "cedula_proveedor"))
    tenders = feeds.procedimientos.select("nro_sicop", "cedula_institucion")
    return (bids.join(tenders, "nro_sicop", "left").groupBy("cedula_institucion")
            .agg(F.approx_count_distinct("cedula_proveedor", DISTINCT_RSD).alias("suppliers")))


def approx_bid_price_quantiles(feeds: RawFeeds) -> DataFrame:
    """Approximate median and 90th percentile of colones unit prices bid per
    product (products with at least twenty such bid lines)."""
    rows = feeds.lineasofertadas.where(
        (F.col("tipo_moneda") == COLONES) & F.col("codigo_producto").isNotNull()
        & F.col("precio_unitario_ofertado").isNotNull())
    q = F.percentile_approx("precio_unitario_ofertado", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("codigo_producto")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .where(F.col("n") >= MIN_GROUP_ROWS)
            .select("codigo_producto", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def frequent_products(feeds: RawFeeds, share: float = FREQUENT_SHARE) -> DataFrame:
    """Products on at least ``share`` of all bid lines, with their counts.

    One aggregation pass counts every product (map-side combined). The total row
    count comes from the files' metadata.
    """
    counts = (feeds.lineasofertadas.groupBy("codigo_producto")
              .agg(F.count(F.lit(1)).alias("rows")))
    total = feeds.lineasofertadas.count()
    return (counts.where(F.col("codigo_producto").isNotNull() & (F.col("rows") >= share * total))
            .select("codigo_producto", "rows"))


def audit_sample_award_lines(feeds: RawFeeds, seed: int = 7,
                             share: float = AUDIT_SHARE) -> DataFrame:
    """Stratified random sample of award lines: ceil(share * m) members drawn
    uniformly without replacement from each institution's m award lines.

    Each member gets a seeded hash draw u in [0, 1); a stratum's sample is
    its ceil(share * m) smallest draws. Only members below a per-stratum
    cut-off (a few standard deviations above the expected k-th draw) are
    ranked; a stratum whose cut-off keeps fewer than k members is ranked in
    full, so the sample is exact while the ranking touches about k members.
    """
    keys = ["nro_sicop", "nro_acto", "nro_oferta", "nro_linea"]
    population = feeds.lineasadjudicadas.select(*keys).distinct()
    tenders = feeds.procedimientos.select("nro_sicop", "cedula_institucion")
    members = population.join(tenders, "nro_sicop", "left")
    draw = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]), F.lit(1 << 53))
            / F.lit(float(1 << 53)))
    members = members.withColumn("_u", draw)
    sizes = (members.groupBy("cedula_institucion").agg(F.count(F.lit(1)).alias("_m"))
             .withColumn("_k", F.ceil(F.col("_m") * share).cast("long"))
             .withColumn("_cut", F.least(F.lit(1.0), (F.col("_k") + 4 * F.sqrt("_k") + 10)
                                         / F.col("_m")))
             .withColumnRenamed("cedula_institucion", "_s"))
    with_cut = (members.join(sizes, F.col("cedula_institucion").eqNullSafe(F.col("_s")))
                .drop("_s"))
    kept = (with_cut.where(F.col("_u") < F.col("_cut"))
            .groupBy(F.col("cedula_institucion").alias("_s"))
            .agg(F.count(F.lit(1)).alias("_kept")))
    short = (sizes.join(kept, "_s", "left")
             .where(F.coalesce("_kept", F.lit(0)) < F.col("_k"))
             .select("_s", F.lit(True).alias("_short")))
    candidates = (with_cut.join(short, F.col("cedula_institucion").eqNullSafe(F.col("_s")), "left")
                  .where(F.col("_short").isNotNull() | (F.col("_u") < F.col("_cut"))))
    ranked = rank_within(candidates.select("cedula_institucion", *keys, "_u", "_k"),
                         ["cedula_institucion"], "_u", "_r")
    return (ranked.where(F.col("_r") <= F.col("_k"))
            .select("cedula_institucion", *keys))
