"""Competition, bidder and official reports.

Order-dependent answers (ranks, gaps between consecutive events) use the
range-chunked operators of ``operators.ordered`` so that a supplier or tender
with a very large share of all bids is processed by many tasks, not one.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.expressions import (
    COLONES, YES_TOKEN, days_between, fold_accents, line_amount, money_columns, total_colones,
)
from procurelake.operators.ordered import previous_within, rank_within, struct_min
from procurelake.plans.quality import is_eligible
from procurelake.plans.spend import valued_award_lines
from procurelake.sources.tables import RawFeeds

DIRECT_PURCHASE = "CONTRATACIÓN DIRECTA"   # procedure type of direct purchases
SPLIT_WINDOW_DAYS = 30
DEFAULT_SEARCH_WORDS = ("mantenimiento", "ascensor")


def bid_line_values(feeds: RawFeeds, repeats: bool = False) -> DataFrame:
    """Distinct bid lines, or all with their ``repeats``, with their value in colones (``value_crc``)."""
    amount = line_amount("precio_unitario_ofertado", "cantidad_ofertada", "descuento", "iva",
                         "otros_impuestos", "acarreos")
    lines = feeds.lineasofertadas
    return ((lines if repeats else lines.distinct())
            .withColumn("value_crc", total_colones(amount, "tipo_moneda", "tipo_cambio_crc")))


def _best_bid_values(feeds: RawFeeds) -> DataFrame:
    """Smallest non-NULL colones value of each (tender, line, bid)."""
    return (bid_line_values(feeds)
            .where(F.col("nro_linea").isNotNull() & F.col("value_crc").isNotNull())
            .groupBy("nro_sicop", "nro_linea", "nro_oferta")
            .agg(F.min("value_crc").alias("value_crc")))


def bids_per_line(feeds: RawFeeds) -> DataFrame:
    """Bids and distinct suppliers drawn by each requested line."""
    lines = (feeds.lineasproc.where(F.col("numero_linea").isNotNull())
             .select("nro_sicop", "numero_linea").distinct())
    bid_lines = (feeds.lineasofertadas.select("nro_sicop", F.col("nro_linea").alias("numero_linea"),
                                              "nro_oferta").distinct())
    owners = feeds.ofertas.select("nro_oferta", "nro_sicop", "cedula_proveedor").distinct()
    counts = (bid_lines.join(owners, ["nro_oferta", "nro_sicop"], "left")
              .groupBy("nro_sicop", "numero_linea")
              .agg(F.countDistinct("nro_oferta").alias("bids"),
                   F.countDistinct("cedula_proveedor").alias("suppliers")))
    return (lines.join(counts, ["nro_sicop", "numero_linea"], "left")
            .select("nro_sicop", "numero_linea", F.coalesce("bids", F.lit(0)).alias("bids"),
                    F.coalesce("suppliers", F.lit(0)).alias("suppliers")))


def single_bid_tenders(feeds: RawFeeds) -> DataFrame:
    """Tenders that received exactly one (distinct) bid."""
    per_tender = (feeds.ofertas.groupBy("nro_sicop")
                  .agg(F.countDistinct("nro_oferta").alias("_n"),
                       F.max("nro_oferta").alias("nro_oferta"),
                       F.max("cedula_proveedor").alias("cedula_proveedor"))
                  .where(F.col("_n") == 1))
    return (feeds.procedimientos.select("nro_sicop", "cedula_institucion", "tipo_procedimiento")
            .join(per_tender, "nro_sicop")
            .select("nro_sicop", "cedula_institucion", "tipo_procedimiento", "nro_oferta",
                    "cedula_proveedor"))


def awards_not_lowest_bid(feeds: RawFeeds) -> DataFrame:
    """Awards that went to a bid while a cheaper eligible bid existed."""
    values = _best_bid_values(feeds)
    eligible = feeds.ofertas.where(is_eligible()).select("nro_oferta").distinct()
    lowest = (values.join(eligible, "nro_oferta", "left_semi")
              .groupBy("nro_sicop", "nro_linea")
              .agg(struct_min("value_crc", "nro_oferta").alias("_low"))
              .select("nro_sicop", "nro_linea", F.col("_low.value_crc").alias("lowest_crc"),
                      F.col("_low.nro_oferta").alias("lowest_oferta")))
    awards = (feeds.lineasadjudicadas.where(F.col("nro_oferta").isNotNull())
              .select("nro_sicop", "nro_linea", "nro_oferta").distinct())
    return (awards.join(values.withColumnRenamed("value_crc", "awarded_crc"),
                        ["nro_sicop", "nro_linea", "nro_oferta"])
            .join(lowest, ["nro_sicop", "nro_linea"])
            .where(F.col("lowest_crc") < F.col("awarded_crc"))
            .select("nro_sicop", "nro_linea", "nro_oferta", "awarded_crc", "lowest_crc",
                    "lowest_oferta"))


def bid_price_dispersion(feeds: RawFeeds, min_bids: int = 3) -> DataFrame:
    """Spread of colones unit prices bid on each line (at least three bids)."""
    prices = (feeds.lineasofertadas
              .where((F.col("tipo_moneda") == COLONES) & F.col("precio_unitario_ofertado").isNotNull()
                     & F.col("nro_linea").isNotNull())
              .groupBy("nro_oferta", "nro_sicop", "nro_linea")
              .agg(F.min("precio_unitario_ofertado").alias("p")))
    return (prices.groupBy("nro_sicop", "nro_linea")
            .agg(F.count(F.lit(1)).alias("bids"), F.avg("p").alias("mean_price"),
                 F.stddev_samp("p").alias("sd_price"))
            .where(F.col("bids") >= min_bids)
            .withColumn("cv", F.when(F.col("mean_price") != 0,
                                     F.col("sd_price") / F.col("mean_price"))))


def bid_rank_per_line(feeds: RawFeeds) -> DataFrame:
    """Rank of each bid on its line by colones value (ties share a rank)."""
    return (rank_within(_best_bid_values(feeds), ["nro_sicop", "nro_linea"], "value_crc", size_col="bids")
            .select("nro_sicop", "nro_linea", "nro_oferta", "value_crc", "rank", "bids"))


def split_purchase_candidates(feeds: RawFeeds, within_days: int = SPLIT_WINDOW_DAYS) -> DataFrame:
    """Consecutive direct purchases of one item by one institution published
    less than ``within_days`` apart."""
    tenders = (feeds.procedimientos
               .where((F.col("tipo_procedimiento") == DIRECT_PURCHASE)
                      & F.col("cedula_institucion").isNotNull()
                      & F.col("fecha_publicacion").isNotNull())
               .select("nro_sicop", "cedula_institucion", "fecha_publicacion"))
    items = (feeds.lineasproc.where(F.col("codigo_identificacion").isNotNull())
             .select("nro_sicop", "codigo_identificacion").distinct())
    buys = tenders.join(items, "nro_sicop")
    paired = previous_within(buys, ["cedula_institucion", "codigo_identificacion"],
                             ["fecha_publicacion", "nro_sicop"],
                             ["fecha_publicacion", "nro_sicop"])
    days = days_between("fecha_publicacion", "prev_fecha_publicacion")
    return (paired.where(F.col("prev_nro_sicop").isNotNull())
            .select("cedula_institucion", "codigo_identificacion",
                    F.col("prev_nro_sicop").alias("first_sicop"),
                    F.col("nro_sicop").alias("next_sicop"), days.alias("days"))
            .where(F.col("days") < within_days))


def officials_workload(feeds: RawFeeds) -> DataFrame:
    """Per official: tenders handled, their institutions, and roles held."""
    f = feeds.funcionariorol.where(F.col("cedula_funcionario").isNotNull())
    tenders = feeds.procedimientos.select("nro_sicop", "cedula_institucion").distinct()
    role = F.lower(F.regexp_replace("rol", r"^\s+|\s+$", ""))
    return (f.join(tenders, "nro_sicop", "left").groupBy("cedula_funcionario")
            .agg(F.countDistinct("nro_sicop").alias("tenders"),
                 F.countDistinct("cedula_institucion").alias("institutions"),
                 F.array_sort(F.collect_set(role)).alias("roles")))


def tender_officials_flat(tenders_df: DataFrame) -> DataFrame:
    """One row per (tender, official) from the nested tenders table, without
    the all-NULL placeholder of tenders that have no official."""
    exploded = tenders_df.select("nro_sicop", F.explode("funcionarios").alias("f"))
    placeholder = (F.col("f.nombre").isNull() & F.col("f.cedula").isNull()
                   & F.col("f.rol").isNull())
    return exploded.where(~placeholder).select("nro_sicop", "f.nombre", "f.cedula", "f.rol")


def normalize_word(word: str) -> str:
    decomposed = unicodedata.normalize("NFD", word)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def search_tender_text(feeds: RawFeeds, words: tuple[str, ...] = DEFAULT_SEARCH_WORDS) -> DataFrame:
    """Tenders whose description contains every given word as a whole word,
    ignoring case and accents."""
    wanted = [normalize_word(w) for w in words]
    tokens = F.split(fold_accents("descripcion"), r"[^\p{L}\p{N}]+")
    cond = F.lit(True)
    for w in wanted:
        cond = cond & F.array_contains(F.col("_tokens"), w)
    return (feeds.procedimientos.where(F.col("descripcion").isNotNull())
            .select("nro_sicop", "cedula_institucion", tokens.alias("_tokens"))
            .where(cond).select("nro_sicop", "cedula_institucion"))


def supplier_activity(feeds: RawFeeds) -> DataFrame:
    """Per supplier: bids, tenders and lines bid, award lines won and their value."""
    o = feeds.ofertas.where(F.col("cedula_proveedor").isNotNull())
    bidding = (o.groupBy("cedula_proveedor")
               .agg(F.countDistinct("nro_oferta").alias("bids"),
                    F.countDistinct("nro_sicop").alias("tenders_bid")))
    owners = o.select("nro_oferta", "cedula_proveedor").distinct()
    lines = (feeds.lineasofertadas.where(F.col("nro_linea").isNotNull())
             .select("nro_oferta", "nro_linea").distinct()
             .join(owners, "nro_oferta")
             .groupBy("cedula_proveedor").agg(F.count(F.lit(1)).alias("lines_bid")))
    won = (valued_award_lines(feeds).where(F.col("cedula_proveedor").isNotNull())
           .groupBy("cedula_proveedor")
           .agg(F.count(F.lit(1)).alias("award_lines"), F.sum("usd").alias("usd")))
    out = bidding.join(lines, "cedula_proveedor", "full").join(won, "cedula_proveedor", "full")
    return out.select("cedula_proveedor",
                      *[F.coalesce(c, F.lit(0)).alias(c)
                        for c in ["bids", "tenders_bid", "lines_bid", "award_lines"]], "usd")


def supplier_activity_span(feeds: RawFeeds) -> DataFrame:
    """First and last bid, active months and longest gap between consecutive
    distinct bid times of each supplier."""
    times = (feeds.ofertas.where(F.col("cedula_proveedor").isNotNull())
             .select("cedula_proveedor", F.col("fecha_presentacion").alias("t")).distinct())
    summary = (times.groupBy("cedula_proveedor")
               .agg(F.min("t").alias("first_bid"), F.max("t").alias("last_bid"),
                    F.countDistinct(F.trunc(F.to_date("t"), "month")).alias("active_months")))
    gaps = (previous_within(times, ["cedula_proveedor"], ["t"], ["t"])
            .groupBy("cedula_proveedor")
            .agg(F.max(days_between("t", "prev_t")).alias("longest_gap_days")))
    return summary.join(gaps, "cedula_proveedor", "left")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).
# --------------------------------------------------------------------------

BIDS_PER_LINE_SQL = """
WITH l AS (SELECT DISTINCT nro_sicop, numero_linea FROM lineasproc WHERE numero_linea IS NOT NULL),
b AS (SELECT DISTINCT lo.nro_sicop, lo.nro_linea, lo.nro_oferta, o.cedula_proveedor
      FROM lineasofertadas lo
      LEFT JOIN (SELECT DISTINCT nro_oferta, nro_sicop, cedula_proveedor FROM ofertas) o
        ON lo.nro_oferta = o.nro_oferta AND lo.nro_sicop = o.nro_sicop)
SELECT l.nro_sicop, l.numero_linea, count(DISTINCT b.nro_oferta) AS bids,
       count(DISTINCT b.cedula_proveedor) AS suppliers
FROM l LEFT JOIN b ON l.nro_sicop = b.nro_sicop AND l.numero_linea = b.nro_linea
GROUP BY 1, 2
"""

SINGLE_BID_TENDERS_SQL = """
WITH c AS (SELECT nro_sicop, count(DISTINCT nro_oferta) AS n, max(nro_oferta) AS nro_oferta,
                  max(cedula_proveedor) AS cedula_proveedor FROM ofertas GROUP BY 1)
SELECT p.nro_sicop, p.cedula_institucion, p.tipo_procedimiento, c.nro_oferta, c.cedula_proveedor
FROM procedimientos p JOIN c ON p.nro_sicop = c.nro_sicop WHERE c.n = 1
"""

_BID_VALUES_SQL = """
SELECT nro_sicop, nro_linea, nro_oferta, min(v) AS value_crc FROM (
  SELECT *, CASE WHEN tipo_moneda = 'USD' THEN amt * tipo_cambio_crc ELSE amt END AS v
  FROM (SELECT *, precio_unitario_ofertado * cantidad_ofertada - descuento + iva
                  + otros_impuestos + acarreos AS amt
        FROM (SELECT DISTINCT * FROM lineasofertadas)))
WHERE nro_linea IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3
"""

AWARDS_NOT_LOWEST_BID_SQL = f"""
WITH v AS ({_BID_VALUES_SQL}),
e AS (SELECT DISTINCT nro_oferta FROM ofertas WHERE estado = 'Presentada' AND elegible = 'Sí'),
low AS (SELECT nro_sicop, nro_linea, min(value_crc) AS lowest_crc,
               arg_min(nro_oferta, (value_crc, nro_oferta)) AS lowest_oferta
        FROM v WHERE nro_oferta IN (SELECT nro_oferta FROM e) GROUP BY 1, 2),
a AS (SELECT DISTINCT nro_sicop, nro_linea, nro_oferta FROM lineasadjudicadas
      WHERE nro_oferta IS NOT NULL)
SELECT a.nro_sicop, a.nro_linea, a.nro_oferta, v.value_crc AS awarded_crc, low.lowest_crc,
       low.lowest_oferta
FROM a JOIN v USING (nro_sicop, nro_linea, nro_oferta) JOIN low USING (nro_sicop, nro_linea)
WHERE low.lowest_crc < v.value_crc
"""

BID_PRICE_DISPERSION_SQL = """
WITH p AS (SELECT nro_oferta, nro_sicop, nro_linea, min(precio_unitario_ofertado) AS p
           FROM lineasofertadas WHERE tipo_moneda = 'CRC' AND precio_unitario_ofertado IS NOT NULL
             AND nro_linea IS NOT NULL GROUP BY 1, 2, 3)
SELECT nro_sicop, nro_linea, count(*) AS bids, avg(p) AS mean_price, stddev_samp(p) AS sd_price,
       CASE WHEN avg(p) <> 0 THEN stddev_samp(p) / avg(p) END AS cv
FROM p GROUP BY 1, 2 HAVING count(*) >= 3
"""

BID_RANK_PER_LINE_SQL = f"""
WITH v AS ({_BID_VALUES_SQL})
SELECT nro_sicop, nro_linea, nro_oferta, value_crc,
       CAST(rank() OVER (PARTITION BY nro_sicop, nro_linea ORDER BY value_crc) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY nro_sicop, nro_linea) AS bids
FROM v
"""

SPLIT_PURCHASE_CANDIDATES_SQL = """
WITH b AS (
  SELECT DISTINCT p.cedula_institucion, l.codigo_identificacion, p.nro_sicop, p.fecha_publicacion
  FROM procedimientos p JOIN lineasproc l ON p.nro_sicop = l.nro_sicop
  WHERE p.tipo_procedimiento = 'CONTRATACIÓN DIRECTA' AND p.cedula_institucion IS NOT NULL
    AND p.fecha_publicacion IS NOT NULL AND l.codigo_identificacion IS NOT NULL),
o AS (SELECT *, lag(nro_sicop) OVER w AS first_sicop, lag(fecha_publicacion) OVER w AS prev_t
      FROM b WINDOW w AS (PARTITION BY cedula_institucion, codigo_identificacion
                          ORDER BY fecha_publicacion, nro_sicop))
SELECT cedula_institucion, codigo_identificacion, first_sicop, nro_sicop AS next_sicop,
       (epoch_us(fecha_publicacion) - epoch_us(prev_t)) / 86400000000.0 AS days
FROM o WHERE first_sicop IS NOT NULL
  AND (epoch_us(fecha_publicacion) - epoch_us(prev_t)) / 86400000000.0 < 30
"""

OFFICIALS_WORKLOAD_SQL = """
SELECT f.cedula_funcionario, count(DISTINCT f.nro_sicop) AS tenders,
       count(DISTINCT p.cedula_institucion) AS institutions,
       coalesce(list_sort(list(DISTINCT lower(regexp_replace(f.rol, '^\\s+|\\s+$', '', 'g')))
                          FILTER (WHERE f.rol IS NOT NULL)), []::VARCHAR[]) AS roles
FROM funcionariorol f
LEFT JOIN (SELECT DISTINCT nro_sicop, cedula_institucion FROM procedimientos) p
  ON f.nro_sicop = p.nro_sicop
WHERE f.cedula_funcionario IS NOT NULL GROUP BY 1
"""

TENDER_OFFICIALS_FLAT_SQL = """
SELECT p.nro_sicop, f.nombre_funcionario AS nombre, f.cedula_funcionario AS cedula, f.rol
FROM procedimientos p JOIN funcionariorol f ON p.nro_sicop = f.nro_sicop
"""

SUPPLIER_ACTIVITY_SQL = """
WITH v AS (SELECT *, CASE WHEN tipo_moneda = 'CRC' THEN amt / nullif(tipo_cambio_dolar, 0)
                          ELSE amt END AS usd
           FROM (SELECT *, precio_unitario_adjudicado * cantidad_adjudicada - descuento + iva
                           + otros_impuestos + acarreos AS amt
                 FROM (SELECT DISTINCT * FROM lineasadjudicadas))),
s AS (SELECT cedula_proveedor FROM ofertas WHERE cedula_proveedor IS NOT NULL
      UNION SELECT cedula_proveedor FROM lineasadjudicadas WHERE cedula_proveedor IS NOT NULL),
b AS (SELECT cedula_proveedor, count(DISTINCT nro_oferta) AS bids,
             count(DISTINCT nro_sicop) AS tenders_bid FROM ofertas GROUP BY 1),
l AS (SELECT o.cedula_proveedor, count(*) AS lines_bid FROM
        (SELECT DISTINCT nro_oferta, nro_linea FROM lineasofertadas WHERE nro_linea IS NOT NULL) x
        JOIN (SELECT DISTINCT nro_oferta, cedula_proveedor FROM ofertas) o
          ON x.nro_oferta = o.nro_oferta GROUP BY 1),
w AS (SELECT cedula_proveedor, count(*) AS award_lines, sum(usd) AS usd FROM v GROUP BY 1)
SELECT s.cedula_proveedor, coalesce(b.bids, 0) AS bids, coalesce(b.tenders_bid, 0) AS tenders_bid,
       coalesce(l.lines_bid, 0) AS lines_bid, coalesce(w.award_lines, 0) AS award_lines, w.usd
FROM s LEFT JOIN b USING (cedula_proveedor) LEFT JOIN l USING (cedula_proveedor)
LEFT JOIN w USING (cedula_proveedor)
"""

SUPPLIER_ACTIVITY_SPAN_SQL = """
WITH t AS (SELECT DISTINCT cedula_proveedor, fecha_presentacion AS t FROM ofertas
           WHERE cedula_proveedor IS NOT NULL),
g AS (SELECT cedula_proveedor,
             (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY cedula_proveedor ORDER BY t)))
               / 86400000000.0 AS gap FROM t)
SELECT t.cedula_proveedor, min(t) AS first_bid, max(t) AS last_bid,
       count(DISTINCT date_trunc('month', t)) AS active_months,
       (SELECT max(gap) FROM g WHERE g.cedula_proveedor = t.cedula_proveedor) AS longest_gap_days
FROM t GROUP BY 1
"""


def small_firm_participation(feeds: RawFeeds) -> DataFrame:
    """How much firms of each size bid and win, with and without advance payment.

    Sizes are compared without case and edge spaces; a supplier without master data
    has an unknown (NULL) size. A tender pays small firms in advance only if its token
    is exactly 'Y'. Bids and award lines are counted once however often they repeat.
    """
    sizes = feeds.proveedores.select("cedula_proveedor", F.lower(F.trim("tamano_proveedor")).alias("size"))
    prepaid = feeds.procedimientos.select(
        "nro_sicop", (F.col("pago_adelantado_pymes").eqNullSafe(YES_TOKEN)).alias("prepaid"))
    won = (feeds.lineasadjudicadas.distinct().where("nro_oferta is not null")
           .select("nro_oferta", money_columns("precio_unitario_adjudicado", "cantidad_adjudicada")["total_dolar"]
                   .alias("usd"))
           .groupBy("nro_oferta").agg(F.sum("usd").alias("usd"), F.lit(1).alias("won")))
    bids = feeds.ofertas.select("nro_oferta", "nro_sicop", "cedula_proveedor").distinct()
    return (bids.join(sizes, "cedula_proveedor", "left").join(prepaid, "nro_sicop", "left").join(won, "nro_oferta", "left")
            .groupBy("size", F.coalesce("prepaid", F.lit(False)).alias("prepaid"))
            .agg(F.countDistinct("cedula_proveedor").alias("suppliers"), F.count("*").alias("bids"),
                 F.count("won").alias("winning_bids"), F.sum("usd").alias("usd")))


SMALL_FIRM_PARTICIPATION_SQL = """
WITH won AS (
  SELECT nro_oferta, sum(CASE WHEN tipo_moneda = 'CRC' THEN amount / nullif(tipo_cambio_dolar, 0) ELSE amount END) AS usd
  FROM (SELECT DISTINCT *, precio_unitario_adjudicado * cantidad_adjudicada - descuento + iva + otros_impuestos
               + acarreos AS amount FROM lineasadjudicadas)
  GROUP BY nro_oferta)
SELECT lower(trim(tamano_proveedor)) AS size, coalesce(pago_adelantado_pymes = 'Y', false) AS prepaid,
       count(DISTINCT b.cedula_proveedor) AS suppliers, count(*) AS bids, count(w.nro_oferta) AS winning_bids,
       sum(usd) AS usd
FROM (SELECT DISTINCT nro_oferta, nro_sicop, cedula_proveedor FROM ofertas) b
LEFT JOIN proveedores USING (cedula_proveedor) LEFT JOIN procedimientos USING (nro_sicop)
LEFT JOIN won w USING (nro_oferta)
GROUP BY ALL
"""
