"""Spend and award reports.

An award line's value is ``total_dolar`` / ``total_crc`` as in the amount
ledger, computed on distinct award-line rows. Reports that attribute spend to
a tender's institution, sector or year first aggregate award lines per tender
and only then join the tender attributes, so the join sees one row per tender
instead of one per award line, and a tender with a huge number of lines costs
no more in the join than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.expressions import (
    YES_TOKEN, days_between, line_amount, money_columns,
)
from procurelake.operators.ordered import median_within
from procurelake.sources.tables import RawFeeds

YEARS = list(range(2019, 2025))   # reporting years of the pivot


def clean_label(c: str) -> F.Column:
    """Text with edge white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def valued_award_lines(feeds: RawFeeds) -> DataFrame:
    """Distinct award-line rows with ``usd`` and ``crc`` values."""
    money = money_columns("precio_unitario_adjudicado", "cantidad_adjudicada")
    return (feeds.lineasadjudicadas.distinct()
            .withColumn("usd", money["total_dolar"]).withColumn("crc", money["total_crc"]))


def award_spend_per_tender(feeds: RawFeeds) -> DataFrame:
    """Per tender id: award lines, usd and crc sums (NULL when all NULL)."""
    return (valued_award_lines(feeds).groupBy("nro_sicop")
            .agg(F.count(F.lit(1)).alias("award_lines"), F.sum("usd").alias("usd"),
                 F.sum("crc").alias("crc")))


def tender_attributes(feeds: RawFeeds) -> DataFrame:
    """Institution, cleaned sector, year and month of each tender."""
    sector = feeds.sector_institucional.select(
        F.col("cedula").alias("cedula_institucion"), clean_label("sector").alias("sector"))
    return (feeds.procedimientos
            .select("nro_sicop", "cedula_institucion", "fecha_publicacion")
            .join(sector, "cedula_institucion", "left")
            .select("nro_sicop", "cedula_institucion", "sector",
                    F.year("fecha_publicacion").alias("year"),
                    F.trunc(F.to_date("fecha_publicacion"), "month").alias("month")))


def _spend_with_tender(feeds: RawFeeds) -> DataFrame:
    return award_spend_per_tender(feeds).join(tender_attributes(feeds), "nro_sicop", "left")


def spend_by_institution(feeds: RawFeeds) -> DataFrame:
    """Total awarded value per buying institution in dollars and colones;
    lines of missing tenders or tenders without institution form the NULL row."""
    per_inst = (_spend_with_tender(feeds).groupBy("cedula_institucion")
                .agg(F.sum("award_lines").alias("award_lines"), F.sum("usd").alias("usd"),
                     F.sum("crc").alias("crc")))
    names = feeds.sector_institucional.select(F.col("cedula").alias("cedula_institucion"),
                                              "nombre_institucion")
    return per_inst.join(names, "cedula_institucion", "left").select(
        "cedula_institucion", "nombre_institucion", "award_lines", "usd", "crc")


def spend_by_sector_year(feeds: RawFeeds) -> DataFrame:
    """Total awarded value per (cleaned) institutional sector and year."""
    return (_spend_with_tender(feeds).groupBy("sector", "year")
            .agg(F.sum("award_lines").alias("award_lines"), F.sum("usd").alias("usd"),
                 F.sum("crc").alias("crc"))
            .select("sector", F.col("year").cast("int").alias("year"), "award_lines", "usd", "crc"))


def spend_by_item_class(feeds: RawFeeds) -> DataFrame:
    """Total awarded value per catalogue classification of the awarded product."""
    products = feeds.productobs.select("codigo_producto", "codigo_identificacion")
    items = feeds.identificacionbs.select("codigo_identificacion", "codigo_clasificacion")
    lines = (valued_award_lines(feeds).select("codigo_producto", "cedula_proveedor", "usd", "crc")
             .join(products, "codigo_producto", "left")
             .join(items, "codigo_identificacion", "left"))
    return (lines.groupBy("codigo_clasificacion")
            .agg(F.count(F.lit(1)).alias("award_lines"),
                 F.countDistinct("cedula_proveedor").alias("suppliers"),
                 F.sum("usd").alias("usd"), F.sum("crc").alias("crc")))


def spend_pivot_by_year(feeds: RawFeeds) -> DataFrame:
    """Awarded dollars per sector, one column per year 2019 to 2024."""
    pivoted = (_spend_with_tender(feeds).groupBy("sector")
               .pivot("year", YEARS).agg(F.sum("usd")))
    return pivoted.select("sector", *[F.col(str(y)).alias(f"usd_{y}") for y in YEARS])


def spend_rollup(feeds: RawFeeds) -> DataFrame:
    """Awarded dollars rolled up: per (sector, institution), per sector, total."""
    rolled = (_spend_with_tender(feeds).rollup("sector", "cedula_institucion")
              .agg(F.grouping_id().alias("_gid"), F.sum("award_lines").alias("award_lines"),
                   F.sum("usd").alias("usd")))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "sector", "cedula_institucion",
                         "award_lines", "usd")


def _spend_per_institution_and(feeds: RawFeeds, period: str) -> DataFrame:
    return (_spend_with_tender(feeds)
            .where(F.col("cedula_institucion").isNotNull() & F.col(period).isNotNull())
            .groupBy("cedula_institucion", period).agg(F.sum("usd").alias("usd")))


def yoy_spend_growth(feeds: RawFeeds) -> DataFrame:
    """Year-over-year change of each institution's awarded dollars."""
    cur = _spend_per_institution_and(feeds, "year").alias("cur")
    prev = _spend_per_institution_and(feeds, "year").alias("prev")
    joined = cur.join(prev, (F.col("cur.cedula_institucion") == F.col("prev.cedula_institucion"))
                      & (F.col("prev.year") == F.col("cur.year") - 1), "left")
    return joined.select(
        F.col("cur.cedula_institucion").alias("cedula_institucion"),
        F.col("cur.year").cast("int").alias("year"), F.col("cur.usd").alias("usd"),
        F.col("prev.usd").alias("prev_usd"),
        F.when(F.col("prev.usd") != 0, F.col("cur.usd") / F.col("prev.usd") - 1).alias("growth"))


def running_spend_by_institution(feeds: RawFeeds) -> DataFrame:
    """Cumulative awarded dollars per institution, month by month.

    The window runs over one row per (institution, month), so its partitions
    are bounded by the number of months, not by the number of award lines.
    """
    monthly = _spend_per_institution_and(feeds, "month")
    upto = (Window.partitionBy("cedula_institucion").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("cedula_institucion", "month", "usd",
                          F.sum(F.coalesce("usd", F.lit(0.0))).over(upto).alias("cumulative_usd"))


def supplier_concentration(feeds: RawFeeds) -> DataFrame:
    """Herfindahl index of each institution's yearly awards among suppliers."""
    lines = (valued_award_lines(feeds)
             .where((F.col("usd") > 0) & F.col("cedula_proveedor").isNotNull())
             .groupBy("nro_sicop", "cedula_proveedor").agg(F.sum("usd").alias("usd")))
    tenders = tender_attributes(feeds).select("nro_sicop", "cedula_institucion", "year")
    per_supplier = (lines.join(tenders, "nro_sicop")
                    .where(F.col("cedula_institucion").isNotNull() & F.col("year").isNotNull())
                    .groupBy("cedula_institucion", "year", "cedula_proveedor")
                    .agg(F.sum("usd").alias("usd")))
    return (per_supplier.groupBy("cedula_institucion", "year")
            .agg(F.count(F.lit(1)).alias("suppliers"), F.sum("usd").alias("usd"),
                 F.sum(F.col("usd") * F.col("usd")).alias("_sq"))
            .select("cedula_institucion", F.col("year").cast("int").alias("year"), "suppliers",
                    "usd", (F.col("_sq") / (F.col("usd") * F.col("usd"))).alias("hhi")))


def top_suppliers_by_award(feeds: RawFeeds, k: int = 100) -> DataFrame:
    """The k suppliers with the largest awarded dollar value.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by one
    merge of k rows per partition; the ranking window then sees k rows.
    """
    per_supplier = (valued_award_lines(feeds).where(F.col("cedula_proveedor").isNotNull())
                    .groupBy("cedula_proveedor")
                    .agg(F.sum("usd").alias("usd"), F.count(F.lit(1)).alias("award_lines"))
                    .where(F.col("usd").isNotNull()))
    top = per_supplier.orderBy(F.col("usd").desc(), F.col("cedula_proveedor").asc()).limit(k)
    order = Window.orderBy(F.col("usd").desc(), F.col("cedula_proveedor").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "cedula_proveedor", "usd", "award_lines")


def latest_act_version(feeds: RawFeeds) -> DataFrame:
    """Each award act at its highest version (exact repeats count once).

    ``max_by`` is an ordinary aggregate with a map-side partial step, so an
    act with many versions never needs its rows in one place.
    """
    acts = feeds.adjudicaciones
    cols = acts.columns
    latest = (acts.groupBy("nro_sicop", "nro_acto")
              .agg(F.max_by(F.struct(*cols), F.col("version")).alias("_row")))
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def void_rate_by_institution(feeds: RawFeeds) -> DataFrame:
    """Share of (latest-version) award acts declared void, per institution."""
    acts = latest_act_version(feeds).select("nro_sicop", "desierto")
    tenders = feeds.procedimientos.select("nro_sicop", "cedula_institucion")
    return (acts.join(tenders, "nro_sicop", "left").groupBy("cedula_institucion")
            .agg(F.count(F.lit(1)).alias("acts"),
                 F.count(F.when(F.col("desierto") == YES_TOKEN, 1)).alias("void_acts"))
            .withColumn("void_share", F.col("void_acts") / F.col("acts")))


def days_to_award(feeds: RawFeeds) -> DataFrame:
    """Days from the close of bid reception to the first firm award."""
    first = (feeds.adjudicaciones.groupBy("nro_sicop")
             .agg(F.min("fecha_adj_firme").alias("first_award")))
    return (feeds.procedimientos.select("nro_sicop", F.col("fecha_cierre_recepcion").alias("closed"))
            .join(first, "nro_sicop")
            .select("nro_sicop", "closed", "first_award",
                    days_between("first_award", "closed").alias("days")))


def monthly_award_volume(feeds: RawFeeds) -> DataFrame:
    """Per calendar month of the firm award date: latest acts, their distinct
    award lines and the lines' dollar value."""
    acts = latest_act_version(feeds).select(
        "nro_sicop", "nro_acto", F.trunc(F.to_date("fecha_adj_firme"), "month").alias("month"))
    lines = (valued_award_lines(feeds).groupBy("nro_sicop", "nro_acto")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("usd").alias("usd")))
    return (acts.join(lines, ["nro_sicop", "nro_acto"], "left").groupBy("month")
            .agg(F.count(F.lit(1)).alias("acts"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("award_lines"),
                 F.sum("usd").alias("usd")))


def award_fill_rate(feeds: RawFeeds) -> DataFrame:
    """Requested against awarded quantity for each requested line with awards."""
    requested = (feeds.lineasproc.distinct().groupBy("nro_sicop", "numero_linea")
                 .agg(F.sum("cantidad_solicitada").alias("requested")))
    awarded = (feeds.lineasadjudicadas.distinct()
               .groupBy("nro_sicop", F.col("nro_linea").alias("numero_linea"))
               .agg(F.sum("cantidad_adjudicada").alias("awarded")))
    return (requested.join(awarded, ["nro_sicop", "numero_linea"])
            .select("nro_sicop", "numero_linea", F.col("requested").cast("double").alias("requested"),
                    F.col("awarded").cast("double").alias("awarded"),
                    F.when(F.col("requested") != 0, F.col("awarded") / F.col("requested"))
                    .alias("fill")))


def multi_award_lines(feeds: RawFeeds) -> DataFrame:
    """Requested lines split among more than one awarded supplier."""
    return (feeds.lineasadjudicadas.where(F.col("nro_linea").isNotNull())
            .groupBy("nro_sicop", "nro_linea")
            .agg(F.countDistinct("cedula_proveedor").alias("suppliers"),
                 F.array_sort(F.collect_set("cedula_proveedor")).alias("proveedores"))
            .where(F.col("suppliers") >= 2))


def award_vs_estimate(feeds: RawFeeds) -> DataFrame:
    """Awarded unit price against the estimated unit price of its line."""
    estimates = (feeds.lineasproc.where(F.col("tipo_moneda").isNotNull())
                 .groupBy("nro_sicop", F.col("numero_linea").alias("nro_linea"), "tipo_moneda")
                 .agg(F.expr("avg(DISTINCT precio_unitario_estimado)").alias("estimated")))
    awards = feeds.lineasadjudicadas.distinct()
    return (awards.join(estimates, ["nro_sicop", "nro_linea", "tipo_moneda"])
            .select("nro_sicop", "nro_acto", "nro_oferta", "nro_linea", "tipo_moneda",
                    F.col("precio_unitario_adjudicado").alias("awarded"), "estimated",
                    F.when(F.col("estimated") != 0,
                           F.col("precio_unitario_adjudicado") / F.col("estimated")).alias("ratio")))


def consortium_bid_share(feeds: RawFeeds) -> DataFrame:
    """Per institution: bids, consortium bids, and how many of each won."""
    bids = feeds.ofertas.select("nro_oferta", "nro_sicop", "nro_consorcio").distinct()
    winners = (feeds.lineasadjudicadas.where(F.col("nro_oferta").isNotNull())
               .select("nro_oferta").distinct().withColumn("_won", F.lit(True)))
    tenders = feeds.procedimientos.select("nro_sicop", "cedula_institucion")
    flagged = (bids.join(winners, "nro_oferta", "left").join(tenders, "nro_sicop", "left")
               .withColumn("_cons", F.col("nro_consorcio").isNotNull())
               .withColumn("_won", F.coalesce("_won", F.lit(False))))
    return (flagged.groupBy("cedula_institucion")
            .agg(F.countDistinct("nro_oferta").alias("bids"),
                 F.countDistinct(F.when(F.col("_cons"), F.col("nro_oferta"))).alias("consortium_bids"),
                 F.countDistinct(F.when(F.col("_won"), F.col("nro_oferta"))).alias("winning_bids"),
                 F.countDistinct(F.when(F.col("_won") & F.col("_cons"), F.col("nro_oferta")))
                 .alias("winning_consortium_bids")))


def benford_award_amounts(feeds: RawFeeds) -> DataFrame:
    """Leading significant digit of positive award-line amounts vs Benford's law."""
    amount = line_amount("precio_unitario_adjudicado", "cantidad_adjudicada", "descuento", "iva",
                         "otros_impuestos", "acarreos")
    amounts = feeds.lineasadjudicadas.distinct().select(amount.alias("a")).where(F.col("a") > 0)
    digit = F.regexp_extract(F.col("a").cast("string"), "[1-9]", 0).cast("int")
    counts = amounts.groupBy(digit.alias("digit")).agg(F.count(F.lit(1)).alias("lines"))
    digits = feeds.lineasadjudicadas.sparkSession.range(1, 10).select(
        F.col("id").cast("int").alias("digit"))
    total = Window.partitionBy()
    return (digits.join(counts, "digit", "left")
            .select("digit", F.coalesce("lines", F.lit(0)).alias("lines"))
            .withColumn("share", F.col("lines") / F.sum("lines").over(total))
            .withColumn("expected", F.log10(1 + 1 / F.col("digit"))))


def price_outliers_by_product(feeds: RawFeeds) -> DataFrame:
    """Award lines priced above three times the median price of the same
    product and currency (groups of at least five lines)."""
    lines = (feeds.lineasadjudicadas.distinct()
             .where(F.col("codigo_producto").isNotNull()
                    & F.col("precio_unitario_adjudicado").isNotNull()
                    & F.col("tipo_moneda").isNotNull()))
    medians = (median_within(lines, ["codigo_producto", "tipo_moneda"], "precio_unitario_adjudicado")
               .where("n >= 5").drop("n"))
    price = F.col("precio_unitario_adjudicado")
    return (lines.join(medians, ["codigo_producto", "tipo_moneda"])
            .where(price > 3 * F.col("median"))
            .select("nro_sicop", "nro_acto", "nro_oferta", "nro_linea", "codigo_producto",
                    "tipo_moneda", price.alias("price"), "median",
                    F.try_divide(price, F.col("median")).alias("ratio")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), stated row by row from each report's definition.
# --------------------------------------------------------------------------

VALUED_AWARDS_SQL = """
SELECT *,
  CASE WHEN tipo_moneda = 'CRC' THEN amt / nullif(tipo_cambio_dolar, 0) ELSE amt END AS usd,
  CASE WHEN tipo_moneda = 'USD' THEN amt * tipo_cambio_crc ELSE amt END AS crc
FROM (SELECT *, precio_unitario_adjudicado * cantidad_adjudicada - descuento + iva
                + otros_impuestos + acarreos AS amt
      FROM (SELECT DISTINCT * FROM lineasadjudicadas))
"""

TENDER_ATTRIBUTES_SQL = """
SELECT p.nro_sicop, p.cedula_institucion,
       lower(regexp_replace(s.sector, '^\\s+|\\s+$', '', 'g')) AS sector,
       CAST(year(p.fecha_publicacion) AS INTEGER) AS year,
       CAST(date_trunc('month', p.fecha_publicacion) AS DATE) AS month
FROM procedimientos p LEFT JOIN sector_institucional s ON p.cedula_institucion = s.cedula
"""

SPEND_BY_INSTITUTION_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL})
SELECT p.cedula_institucion, s.nombre_institucion, count(*) AS award_lines,
       sum(v.usd) AS usd, sum(v.crc) AS crc
FROM v LEFT JOIN procedimientos p ON v.nro_sicop = p.nro_sicop
LEFT JOIN sector_institucional s ON p.cedula_institucion = s.cedula
GROUP BY 1, 2
"""

SPEND_BY_SECTOR_YEAR_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL}), t AS ({TENDER_ATTRIBUTES_SQL})
SELECT t.sector, t.year, count(*) AS award_lines, sum(v.usd) AS usd, sum(v.crc) AS crc
FROM v LEFT JOIN t ON v.nro_sicop = t.nro_sicop GROUP BY 1, 2
"""

SPEND_BY_ITEM_CLASS_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL})
SELECT i.codigo_clasificacion, count(*) AS award_lines,
       count(DISTINCT v.cedula_proveedor) AS suppliers, sum(v.usd) AS usd, sum(v.crc) AS crc
FROM v LEFT JOIN productobs pb ON v.codigo_producto = pb.codigo_producto
LEFT JOIN identificacionbs i ON pb.codigo_identificacion = i.codigo_identificacion
GROUP BY 1
"""

SPEND_PIVOT_BY_YEAR_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL}), t AS ({TENDER_ATTRIBUTES_SQL})
SELECT t.sector,
""" + ",\n".join(f"  sum(v.usd) FILTER (WHERE t.year = {y}) AS usd_{y}" for y in YEARS) + """
FROM v LEFT JOIN t ON v.nro_sicop = t.nro_sicop GROUP BY 1
"""

SPEND_ROLLUP_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL}), t AS ({TENDER_ATTRIBUTES_SQL}),
j AS (SELECT t.sector, t.cedula_institucion, v.usd FROM v LEFT JOIN t ON v.nro_sicop = t.nro_sicop)
SELECT 2 AS level, sector, cedula_institucion, count(*) AS award_lines, sum(usd) AS usd
FROM j GROUP BY 2, 3
UNION ALL SELECT 1, sector, NULL, count(*), sum(usd) FROM j GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, count(*), sum(usd) FROM j
"""

YOY_SPEND_GROWTH_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL}), t AS ({TENDER_ATTRIBUTES_SQL}),
y AS (SELECT t.cedula_institucion, t.year, sum(v.usd) AS usd
      FROM v JOIN t ON v.nro_sicop = t.nro_sicop
      WHERE t.cedula_institucion IS NOT NULL AND t.year IS NOT NULL GROUP BY 1, 2)
SELECT c.cedula_institucion, c.year, c.usd, p.usd AS prev_usd,
       CASE WHEN p.usd <> 0 THEN c.usd / p.usd - 1 END AS growth
FROM y c LEFT JOIN y p ON c.cedula_institucion = p.cedula_institucion AND p.year = c.year - 1
"""

RUNNING_SPEND_BY_INSTITUTION_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL}), t AS ({TENDER_ATTRIBUTES_SQL}),
m AS (SELECT t.cedula_institucion, t.month, sum(v.usd) AS usd
      FROM v JOIN t ON v.nro_sicop = t.nro_sicop
      WHERE t.cedula_institucion IS NOT NULL AND t.month IS NOT NULL GROUP BY 1, 2)
SELECT cedula_institucion, month, usd,
       sum(coalesce(usd, 0)) OVER (PARTITION BY cedula_institucion ORDER BY month) AS cumulative_usd
FROM m
"""

SUPPLIER_CONCENTRATION_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL}), t AS ({TENDER_ATTRIBUTES_SQL}),
s AS (SELECT t.cedula_institucion, t.year, v.cedula_proveedor, sum(v.usd) AS usd
      FROM v JOIN t ON v.nro_sicop = t.nro_sicop
      WHERE v.usd > 0 AND v.cedula_proveedor IS NOT NULL
        AND t.cedula_institucion IS NOT NULL AND t.year IS NOT NULL
      GROUP BY 1, 2, 3),
tot AS (SELECT cedula_institucion, year, sum(usd) AS total FROM s GROUP BY 1, 2)
SELECT s.cedula_institucion, s.year, count(*) AS suppliers, any_value(tot.total) AS usd,
       sum((s.usd / tot.total) * (s.usd / tot.total)) AS hhi
FROM s JOIN tot USING (cedula_institucion, year) GROUP BY 1, 2
"""

TOP_SUPPLIERS_BY_AWARD_SQL = f"""
WITH v AS ({VALUED_AWARDS_SQL}),
s AS (SELECT cedula_proveedor, sum(usd) AS usd, count(*) AS award_lines FROM v
      WHERE cedula_proveedor IS NOT NULL GROUP BY 1 HAVING sum(usd) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY usd DESC, cedula_proveedor) AS INTEGER) AS rank,
       cedula_proveedor, usd, award_lines
FROM s ORDER BY usd DESC, cedula_proveedor LIMIT 100
"""

LATEST_ACT_VERSION_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM adjudicaciones)
QUALIFY row_number() OVER (PARTITION BY nro_sicop, nro_acto ORDER BY version DESC) = 1
"""

VOID_RATE_BY_INSTITUTION_SQL = f"""
WITH a AS ({LATEST_ACT_VERSION_SQL})
SELECT p.cedula_institucion, count(*) AS acts,
       count(*) FILTER (WHERE a.desierto = 'Y') AS void_acts,
       count(*) FILTER (WHERE a.desierto = 'Y') / count(*) AS void_share
FROM a LEFT JOIN procedimientos p ON a.nro_sicop = p.nro_sicop GROUP BY 1
"""

DAYS_TO_AWARD_SQL = """
SELECT p.nro_sicop, p.fecha_cierre_recepcion AS closed, min(a.fecha_adj_firme) AS first_award,
       (epoch_us(min(a.fecha_adj_firme)) - epoch_us(p.fecha_cierre_recepcion)) / 86400000000.0
         AS days
FROM procedimientos p JOIN adjudicaciones a ON p.nro_sicop = a.nro_sicop
GROUP BY p.nro_sicop, p.fecha_cierre_recepcion
"""

MONTHLY_AWARD_VOLUME_SQL = f"""
WITH a AS ({LATEST_ACT_VERSION_SQL}), v AS ({VALUED_AWARDS_SQL}),
l AS (SELECT nro_sicop, nro_acto, count(*) AS n, sum(usd) AS usd FROM v GROUP BY 1, 2)
SELECT CAST(date_trunc('month', a.fecha_adj_firme) AS DATE) AS month, count(*) AS acts,
       coalesce(sum(l.n), 0) AS award_lines, sum(l.usd) AS usd
FROM a LEFT JOIN l ON a.nro_sicop = l.nro_sicop AND a.nro_acto = l.nro_acto GROUP BY 1
"""

AWARD_FILL_RATE_SQL = """
WITH r AS (SELECT nro_sicop, numero_linea, sum(cantidad_solicitada) AS requested
           FROM (SELECT DISTINCT * FROM lineasproc) GROUP BY 1, 2),
a AS (SELECT nro_sicop, nro_linea, sum(cantidad_adjudicada) AS awarded
      FROM (SELECT DISTINCT * FROM lineasadjudicadas) GROUP BY 1, 2)
SELECT r.nro_sicop, r.numero_linea, r.requested, a.awarded,
       CASE WHEN r.requested <> 0 THEN a.awarded / r.requested END AS fill
FROM r JOIN a ON r.nro_sicop = a.nro_sicop AND r.numero_linea = a.nro_linea
"""

MULTI_AWARD_LINES_SQL = """
SELECT nro_sicop, nro_linea, count(DISTINCT cedula_proveedor) AS suppliers,
       list_sort(list(DISTINCT cedula_proveedor) FILTER (WHERE cedula_proveedor IS NOT NULL))
         AS proveedores
FROM lineasadjudicadas WHERE nro_linea IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT cedula_proveedor) >= 2
"""

AWARD_VS_ESTIMATE_SQL = """
WITH e AS (SELECT nro_sicop, numero_linea, tipo_moneda,
                  avg(DISTINCT precio_unitario_estimado) AS estimated
           FROM lineasproc WHERE tipo_moneda IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.nro_sicop, a.nro_acto, a.nro_oferta, a.nro_linea, a.tipo_moneda,
       a.precio_unitario_adjudicado AS awarded, e.estimated,
       CASE WHEN e.estimated <> 0 THEN a.precio_unitario_adjudicado / e.estimated END AS ratio
FROM (SELECT DISTINCT * FROM lineasadjudicadas) a
JOIN e ON a.nro_sicop = e.nro_sicop AND a.nro_linea = e.numero_linea
      AND a.tipo_moneda = e.tipo_moneda
"""

CONSORTIUM_BID_SHARE_SQL = """
WITH b AS (SELECT DISTINCT nro_oferta, nro_sicop, nro_consorcio FROM ofertas),
w AS (SELECT DISTINCT nro_oferta FROM lineasadjudicadas WHERE nro_oferta IS NOT NULL),
f AS (SELECT b.*, p.cedula_institucion, b.nro_consorcio IS NOT NULL AS cons,
             w.nro_oferta IS NOT NULL AS won
      FROM b LEFT JOIN w ON b.nro_oferta = w.nro_oferta
      LEFT JOIN procedimientos p ON b.nro_sicop = p.nro_sicop)
SELECT cedula_institucion, count(DISTINCT nro_oferta) AS bids,
       count(DISTINCT nro_oferta) FILTER (WHERE cons) AS consortium_bids,
       count(DISTINCT nro_oferta) FILTER (WHERE won) AS winning_bids,
       count(DISTINCT nro_oferta) FILTER (WHERE won AND cons) AS winning_consortium_bids
FROM f GROUP BY 1
"""

PRICE_OUTLIERS_BY_PRODUCT_SQL = """
WITH l AS (SELECT DISTINCT * FROM lineasadjudicadas
           WHERE codigo_producto IS NOT NULL AND precio_unitario_adjudicado IS NOT NULL
             AND tipo_moneda IS NOT NULL),
m AS (SELECT codigo_producto, tipo_moneda, median(precio_unitario_adjudicado) AS median
      FROM l GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT l.nro_sicop, l.nro_acto, l.nro_oferta, l.nro_linea, l.codigo_producto, l.tipo_moneda,
       l.precio_unitario_adjudicado AS price, m.median,
       l.precio_unitario_adjudicado / m.median AS ratio
FROM l JOIN m USING (codigo_producto, tipo_moneda)
WHERE l.precio_unitario_adjudicado > 3 * m.median
"""
