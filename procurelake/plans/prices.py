"""Prices over time: a chained price index and repaired exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.expressions import COLONES, DOLLARS, money_columns
from procurelake.operators.ordered import nearest_known, rank_within
from procurelake.sources.tables import RawFeeds


def procurement_price_index(feeds: RawFeeds) -> DataFrame:
    """Yearly price index of awarded goods and services per catalogue segment.

    A year is compared with the one before over the products bought in both, by the
    geometric mean of their price ratios; the index chains these changes and starts
    from 100. A year without such a product has no row and leaves the index as it was.
    Prices are those of colón lines, geometric means per product and year. Products
    outside the catalogue hierarchy form a group of their own, with a NULL segment.
    """
    years = feeds.procedimientos.select("nro_sicop", F.year("fecha_publicacion").alias("year"))
    bought = (feeds.lineasadjudicadas.distinct()
              .where((F.col("tipo_moneda") == COLONES) & (F.col("precio_unitario_adjudicado") > 0)
                     & F.col("codigo_producto").isNotNull())
              .join(years.where("year is not null"), "nro_sicop"))
    prices = bought.groupBy("codigo_producto", "year").agg(
        F.avg(F.ln("precio_unitario_adjudicado")).alias("log_price"))
    before = prices.select("codigo_producto", (F.col("year") + 1).alias("year"), F.col("log_price").alias("log_before"))
    changes = prices.join(before, ["codigo_producto", "year"])

    segments = (feeds.productobs.select("codigo_producto", "codigo_identificacion")
                .join(feeds.identificacionbs.select("codigo_identificacion", "codigo_clasificacion"),
                      "codigo_identificacion")
                .join(feeds.jerarquiaclasificacionbs.select(
                    F.col("codigoClasificacion").alias("codigo_clasificacion"), F.col("codigoSegmento").alias("segment")),
                    "codigo_clasificacion")
                .select("codigo_producto", "segment"))
    yearly = (changes.join(segments, "codigo_producto", "left").groupBy("segment", "year")
              .agg(F.count("*").alias("products"), F.avg(F.col("log_price") - F.col("log_before")).alias("log_change")))
    so_far = Window.partitionBy("segment").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.select("segment", "year", "products", F.exp("log_change").alias("change"),
                         (100 * F.exp(F.sum("log_change").over(so_far))).alias("index"))


PROCUREMENT_PRICE_INDEX_SQL = """
WITH bought AS (
  SELECT a.codigo_producto AS product, year(p.fecha_publicacion) AS year, precio_unitario_adjudicado AS price
  FROM (SELECT DISTINCT * FROM lineasadjudicadas) a JOIN procedimientos p USING (nro_sicop)
  WHERE a.tipo_moneda = 'CRC' AND precio_unitario_adjudicado > 0 AND a.codigo_producto IS NOT NULL
    AND p.fecha_publicacion IS NOT NULL),
prices AS (SELECT product, year, exp(avg(ln(price))) AS price FROM bought GROUP BY ALL),
changes AS (
  SELECT h.codigoSegmento AS segment, n.year, count(*) AS products, exp(avg(ln(n.price / o.price))) AS change
  FROM prices n JOIN prices o ON n.product = o.product AND n.year = o.year + 1
  LEFT JOIN productobs b ON b.codigo_producto = n.product
  LEFT JOIN identificacionbs i ON i.codigo_identificacion = b.codigo_identificacion
  LEFT JOIN jerarquiaclasificacionbs h ON h.codigoClasificacion = i.codigo_clasificacion
  GROUP BY ALL)
SELECT segment, CAST(year AS INTEGER) AS year, products, change,
       100 * product(change) OVER (PARTITION BY segment ORDER BY year) AS index
FROM changes
"""


def daily_rates(rates: DataFrame) -> DataFrame:
    """(day, rate): the median of the distinct rates seen on each day.

    The middle rates are picked by rank, so a day with very many of them is spread
    over tasks.
    """
    distinct = rates.distinct()
    counts = distinct.groupBy("day").agg(F.count("*").alias("n"))
    ranked = rank_within(distinct, ["day"], "rate").join(counts, "day")
    middle = F.col("rank").isin(F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2))
    return ranked.where(middle).groupBy("day").agg(F.avg("rate").alias("rate"))


def repair_exchange_rates(feeds: RawFeeds) -> DataFrame:
    """Colón and dollar lines whose exchange rate is missing or zero, valued with the
    usual rate of the day their tender was published.

    The usual rate is the median of the distinct rates that other lines carry on that
    day. A day without any takes that of the latest earlier day that has one, or else
    of the earliest later day. Lines of unknown days keep a NULL rate.
    """
    days = feeds.procedimientos.select("nro_sicop", F.to_date("fecha_publicacion").alias("day"))
    own = F.when(F.col("tipo_moneda") == COLONES, F.col("tipo_cambio_dolar")).when(
        F.col("tipo_moneda") == DOLLARS, F.col("tipo_cambio_crc"))
    sides = []
    for feed, kind in (("lineasofertadas", "ofertad"), ("lineasadjudicadas", "adjudicad")):
        lines = feeds.get(feed).distinct().where(F.col("tipo_moneda").isin(COLONES, DOLLARS))
        sides.append(lines.join(days, "nro_sicop", "left").select(
            F.lit(feed).alias("feed"), "nro_sicop", "nro_oferta", "nro_linea", "tipo_moneda", "day", own.alias("own"),
            F.col(f"cantidad_{kind}a").alias("quantity"), F.col(f"precio_unitario_{kind}o").alias("price"),
            "descuento", "iva", "otros_impuestos", "acarreos"))
    lines = sides[0].unionAll(sides[1])
    known = daily_rates(lines.where("own > 0 and day is not null").select("day", F.col("own").alias("rate")))
    broken = lines.where("own is null or own = 0")
    calendar = broken.where("day is not null").select("day").distinct().join(known, "day", "full")
    repaired = broken.join(nearest_known(calendar, "day", "rate"), "day", "left").withColumns(
        {"tipo_cambio_dolar": F.col("rate"), "tipo_cambio_crc": F.col("rate")})
    money = money_columns("price", "quantity")
    return repaired.select("feed", "nro_sicop", "nro_oferta", "nro_linea", "tipo_moneda", "rate",
                           money["total_dolar"].alias("total_dolar"), money["total_crc"].alias("total_crc"))


REPAIR_EXCHANGE_RATES_SQL = """
WITH lines AS (
  SELECT 'lineasofertadas' AS feed, nro_sicop, nro_oferta, nro_linea, tipo_moneda, tipo_cambio_crc, tipo_cambio_dolar,
         precio_unitario_ofertado * cantidad_ofertada - descuento + iva + otros_impuestos + acarreos AS amount
  FROM (SELECT DISTINCT * FROM lineasofertadas)
  UNION ALL
  SELECT 'lineasadjudicadas', nro_sicop, nro_oferta, nro_linea, tipo_moneda, tipo_cambio_crc, tipo_cambio_dolar,
         precio_unitario_adjudicado * cantidad_adjudicada - descuento + iva + otros_impuestos + acarreos
  FROM (SELECT DISTINCT * FROM lineasadjudicadas)),
dated AS (
  SELECT l.*, CAST(p.fecha_publicacion AS DATE) AS day,
         CASE tipo_moneda WHEN 'CRC' THEN tipo_cambio_dolar ELSE tipo_cambio_crc END AS own
  FROM lines l LEFT JOIN procedimientos p USING (nro_sicop) WHERE tipo_moneda IN ('CRC', 'USD')),
usual AS (SELECT day, median(DISTINCT own) AS rate FROM dated WHERE own > 0 AND day IS NOT NULL GROUP BY day),
repaired AS (
  SELECT *, coalesce((SELECT arg_max(rate, u.day) FROM usual u WHERE u.day <= d.day),
                     (SELECT arg_min(rate, u.day) FROM usual u WHERE u.day > d.day)) AS rate
  FROM dated d WHERE own IS NULL OR own = 0)
SELECT feed, nro_sicop, nro_oferta, nro_linea, tipo_moneda, rate,
       CASE tipo_moneda WHEN 'CRC' THEN amount / rate ELSE amount END AS total_dolar,
       CASE tipo_moneda WHEN 'USD' THEN amount * rate ELSE amount END AS total_crc
FROM repaired
"""
