"""Conformed and reporting tables of the procurement warehouse.

Each builder is a pure ``DataFrame -> DataFrame`` function over raw feeds or
over other builders' results, so the whole chain from raw feeds to a report
is one lazy plan that Catalyst prunes and optimises end to end.

Conformed tables:
  tenders             tenders with institution and nested officials
  catalog_items       catalogue items with nested products
  tender_lines        requested lines, typed, with tender and item context
  bid_lines           bids with lines, representatives and consortia
  consortium_members  member suppliers of each consortium
  award_lines         award lines with their act, typed and deduplicated

Reporting tables:
  line_summary          per requested line: bids received, bids awarded
  amount_ledger         every award and bid line in dollars and colones
  awarded_lines_report  requested beside awarded, per line and award

Known quirks that are kept on purpose, because downstream users rely on the
same numbers: a line requested in two lots repeats its bids and awards once
per lot; two versions of an award act give two award rows; currency tokens
other than exact 'CRC' / 'USD' pass unconverted into both totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.expressions import (
    AWARD_APPEAL_TRUE, BID_ELIGIBLE, BID_SUBMITTED, YES_TOKEN, flag_three_valued,
    flag_two_valued, id_text, money_columns, to_double, to_int_truncated,
    truncate_to_millis,
)
from procurelake.operators.relational import drop_matching, nest_children, repeat_elements

TENDER_COLUMNS = [
    "nro_sicop", "cedula_institucion", "nro_procedimiento", "cod_unidad_compra",
    "nombre_unidad_compra", "tipo_procedimiento", "modalidad_procedimiento",
    "excepcion_cd", "descripcion", "pago_adelantado_pymes",
]
MILESTONES = [
    "fecha_publicacion", "fecha_invitacion", "fecha_inicio_recepcion",
    "fecha_cierre_recepcion", "fecha_apertura", "fecha_limite_recursos",
]
INSTITUTION_COLUMNS = ["nombre_institucion", "nota", "codigo_hacienda", "sector"]
MONEY_TAIL = ["descuento", "iva", "otros_impuestos", "acarreos", "tipo_cambio_crc",
              "tipo_cambio_dolar"]


# --------------------------------------------------------------------------
# Conformed tables
# --------------------------------------------------------------------------

def tenders(procedimientos: DataFrame, funcionariorol: DataFrame,
            sector_institucional: DataFrame) -> DataFrame:
    """Tenders with their institution and the officials who handled them.

    One row per distinct combination of tender and institution columns;
    ``funcionarios`` holds one (nombre, cedula, rol) per official row, repeats
    kept. A tender with no official holds a single all-NULL element.
    """
    p = procedimientos.alias("p")
    s = sector_institucional.alias("s")
    parent = p.join(s, F.col("p.cedula_institucion") == F.col("s.cedula"), "left").select(
        *[F.col(f"p.{c}") for c in TENDER_COLUMNS + MILESTONES],
        F.col("s.nombre_institucion"), F.col("s.nota"),
        F.col("s.codigo").alias("codigo_hacienda"), F.col("s.sector"))
    officials = funcionariorol.select(
        "nro_sicop", F.col("nombre_funcionario").alias("nombre"),
        F.col("cedula_funcionario").alias("cedula"), F.col("rol"))
    nested = nest_children(parent, officials, "nro_sicop", ["nombre", "cedula", "rol"],
                           "funcionarios", TENDER_COLUMNS + INSTITUTION_COLUMNS + MILESTONES)
    return nested.select(*TENDER_COLUMNS, "funcionarios", *INSTITUTION_COLUMNS, *MILESTONES)


def catalog_items(identificacionbs: DataFrame, productobs: DataFrame) -> DataFrame:
    """Catalogue items with the products that belong to them.

    An item with no product holds a single all-NULL element; products of an
    unknown or NULL item appear nowhere.
    """
    item_cols = ["codigo_identificacion", "nombre_identificacion",
                 "aspectos_ambientales_sociales", "codigo_clasificacion"]
    products = productobs.select(
        "codigo_identificacion", F.col("codigo_producto").alias("codigo"), "desc_bien_servicio")
    return nest_children(identificacionbs.select(*item_cols), products, "codigo_identificacion",
                         ["codigo", "desc_bien_servicio"], "productos", item_cols)


def tender_lines(lineasproc: DataFrame, tenders_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Requested tender lines, typed, each with its tender and catalogue item.

    One row per requested line row (repeats kept). Ids become text, the
    requested quantity is truncated to an int, and the SME advance-payment
    token becomes a boolean that is true only for the exact token 'Y'.
    """
    lp = lineasproc.alias("lp")
    t = tenders_df.alias("t")
    c = catalog_df.alias("c")
    joined = (lp.join(t, F.col("lp.nro_sicop") == F.col("t.nro_sicop"), "left")
                .join(c, F.col("lp.codigo_identificacion") == F.col("c.codigo_identificacion"),
                      "left"))
    return joined.select(
        id_text("lp.nro_sicop").alias("nro_sicop"),
        F.col("lp.numero_linea").try_cast("int").alias("nro_linea"),
        F.col("lp.numero_partida").try_cast("int").alias("nro_partida"),
        to_int_truncated("lp.cantidad_solicitada").alias("cantidad_solicitada"),
        to_double("lp.precio_unitario_estimado").alias("precio_unitario_estimado"),
        F.col("lp.tipo_moneda").cast("string").alias("tipo_moneda"),
        to_double("lp.tipo_cambio_crc").alias("tipo_cambio_crc"),
        to_double("lp.tipo_cambio_dolar").alias("tipo_cambio_dolar"),
        id_text("lp.codigo_identificacion").alias("codigo_identificacion"),
        F.col("lp.subpartida_og").cast("string").alias("subpartida_og"),
        id_text("t.cedula_institucion").alias("cedula_institucion"),
        *[F.col(f"t.{n}").cast("string").alias(n) for n in
          ["nro_procedimiento", "cod_unidad_compra", "nombre_unidad_compra",
           "tipo_procedimiento", "modalidad_procedimiento", "excepcion_cd", "descripcion"]],
        flag_two_valued("t.pago_adelantado_pymes", YES_TOKEN).alias("pago_adelantado_pymes"),
        F.col("t.funcionarios"),
        *[F.col(f"t.{n}").cast("string").alias(n) for n in INSTITUTION_COLUMNS],
        *[F.col(f"t.{n}").try_cast("timestamp").alias(n) for n in MILESTONES],
        F.col("c.nombre_identificacion").cast("string").alias("nombre_identificacion"),
        F.col("c.aspectos_ambientales_sociales").cast("string")
         .alias("aspectos_ambientales_sociales"),
        id_text("c.codigo_clasificacion").alias("codigo_clasificacion"),
        F.col("c.productos"),
    )


def supplier_lists(representantes: DataFrame, consorcios: DataFrame) -> DataFrame:
    """Per supplier: its legal representatives and the consortia it belongs to.

    Both lists are built per supplier *before* joining to bids, so a supplier
    with neither is simply absent (and reads as NULL arrays after a left
    join). Representation dates are kept at millisecond precision.
    """
    reps = representantes.groupBy("cedula_proveedor").agg(F.array_sort(F.collect_list(F.struct(
        id_text("cedula_representante").alias("cedula_representante"),
        F.col("nombre_representante").cast("string").alias("nombre_representante"),
        F.col("tipo_representante").cast("string").alias("tipo_representante"),
        truncate_to_millis("fecha_inscripcion").alias("fecha_inscripcion"),
        truncate_to_millis("fecha_fin_presentacion").alias("fecha_fin_presentacion"),
    ))).alias("lista_de_representantes"))
    cons = (consorcios.where(F.col("cedula_proveedor").isNotNull())
            .groupBy("cedula_proveedor")
            .agg(F.array_sort(F.collect_list(id_text("nro_consorcio")))
                 .alias("lista_de_consorcios_del_proveedor")))
    return reps.join(cons, "cedula_proveedor", "full")


def bid_line_rows(ofertas: DataFrame, lineasofertadas: DataFrame) -> DataFrame:
    """Bids with their lines, as in ``bid_lines`` but without the bidder's lists: all
    that tables about lines and amounts need.

    Exact repeated bid headers count once (deduplicated before the rescue
    columns are dropped); bid-line repeats are kept; a bid with no line gives
    one row with NULL line columns. Status tokens decode to three-valued
    booleans. The schema is open: any further feed column passes through.
    """
    key = ["nro_oferta", "nro_sicop"]
    # Partition headers on the join key first: the dedupe then runs inside
    # that partitioning and the join reuses it, one shuffle instead of two.
    headers = drop_matching(ofertas.repartition(*key).distinct(), "rescue")
    lines = drop_matching(lineasofertadas, "rescue")
    clash = (set(headers.columns) & set(lines.columns)) - set(key)
    if clash:
        raise ValueError(f"bid headers and bid lines share non-key columns: {sorted(clash)}")
    bids = headers.join(lines, key, "left")
    typed = {
        "cedula_proveedor": id_text("cedula_proveedor"),
        "nro_oferta": id_text("nro_oferta"),
        "nro_sicop": id_text("nro_sicop"),
        "estado": flag_three_valued("estado", *BID_SUBMITTED),
        "elegible": flag_three_valued("elegible", *BID_ELIGIBLE),
        "nro_consorcio": id_text("nro_consorcio"),
        "nro_linea": id_text("nro_linea"),
        "codigo_producto": id_text("codigo_producto"),
    }
    header_cols = ["cedula_proveedor"] + [c for c in headers.columns if c != "cedula_proveedor"]
    line_cols = [c for c in lines.columns if c not in key]
    return bids.select(*[typed.get(c, F.col(c)).alias(c) for c in header_cols + line_cols])


def bid_lines(ofertas: DataFrame, lineasofertadas: DataFrame, representantes: DataFrame,
              consorcios: DataFrame) -> DataFrame:
    """Bids with their lines, the bidder's representatives and consortia (NULL lists
    for a bidder with neither)."""
    rows = bid_line_rows(ofertas, lineasofertadas)
    lists = supplier_lists(representantes, consorcios).withColumn(
        "cedula_proveedor", id_text("cedula_proveedor"))
    return rows.join(lists, "cedula_proveedor", "left").select(
        *rows.columns, "lista_de_representantes", "lista_de_consorcios_del_proveedor")


def consortium_members(consorcios: DataFrame) -> DataFrame:
    """For each consortium, the list of its member suppliers (repeats kept,
    NULL members left out, so an all-NULL consortium has an empty list)."""
    return (consorcios
            .groupBy(id_text("nro_consorcio").alias("nro_consorcio"))
            .agg(F.array_sort(F.collect_list(id_text("cedula_proveedor")))
                 .alias("lista_de_proveedores_del_consorcio")))


def award_lines(lineasadjudicadas: DataFrame, adjudicaciones: DataFrame,
                productobs: DataFrame) -> DataFrame:
    """Award lines with their award act, typed, decoded and deduplicated.

    Tender, act, dates, flags and version come from the act, so a line whose
    act is missing has NULL keys and false flags. An act with two versions
    gives two rows per line. The product code is NULL when the product is
    unknown. Exact duplicate output rows are removed.
    """
    la = lineasadjudicadas.alias("la")
    a = adjudicaciones.alias("a")
    pb = productobs.select("codigo_producto").alias("pb")
    joined = (la.join(a, (F.col("la.nro_sicop") == F.col("a.nro_sicop"))
                      & (F.col("la.nro_acto") == F.col("a.nro_acto")), "left")
                .join(pb, F.col("la.codigo_producto") == F.col("pb.codigo_producto"), "left"))
    return joined.select(
        id_text("a.nro_sicop").alias("nro_sicop"),
        id_text("a.nro_acto").alias("nro_acto"),
        F.col("a.fecha_adj_firme").try_cast("timestamp").alias("fecha_adj_firme"),
        F.col("a.fecha_comunicacion").try_cast("timestamp").alias("fecha_comunicacion"),
        flag_two_valued("a.permite_recursos", AWARD_APPEAL_TRUE).alias("permite_recursos"),
        flag_two_valued("a.desierto", YES_TOKEN).alias("desierto"),
        flag_two_valued("a.es_valido", YES_TOKEN).alias("es_valido"),
        id_text("a.version").alias("version"),
        id_text("la.nro_oferta").alias("nro_oferta"),
        id_text("la.nro_linea").alias("nro_linea"),
        id_text("la.cedula_proveedor").alias("cedula_proveedor"),
        F.col("la.cantidad_adjudicada").cast("string").alias("cantidad_adjudicada"),
        to_double("la.precio_unitario_adjudicado").alias("precio_unitario_adjudicado"),
        F.col("la.tipo_moneda").cast("string").alias("tipo_moneda"),
        *[to_double(f"la.{c}").alias(c) for c in MONEY_TAIL],
        id_text("pb.codigo_producto").alias("codigo_producto"),
    ).distinct()


# --------------------------------------------------------------------------
# Reporting tables
# --------------------------------------------------------------------------

def _line_int(c: str) -> F.Column:
    return to_int_truncated(c)


def line_summary(tender_lines_df: DataFrame, bid_lines_df: DataFrame,
                 award_lines_df: DataFrame) -> DataFrame:
    """Per requested tender line: the bids received and the bids awarded.

    A line is listed when it was requested and bid on. Each bid (and award)
    appears once per (requested row, bid row) pair, so a line requested in m
    lots repeats each element m times. ``adjudicadas`` is NULL when the line
    has no award row and empty when its award rows carry no bid id.

    Plan: aggregate each side to one row per (tender, line) *before* joining
    (a count m for requests, one list for bids and one for awards) and then
    repeat each list m times, instead of joining rows and grouping the
    fan-out. The joins then see one row per line on every side.
    """
    requested = (tender_lines_df.where(F.col("nro_linea").isNotNull())
                 .groupBy("nro_sicop", "nro_linea").agg(F.count(F.lit(1)).alias("m"))
                 .withColumnRenamed("nro_linea", "_line"))
    bids = (bid_lines_df.where(F.col("nro_linea").isNotNull())
            .groupBy("nro_sicop", "nro_linea")
            .agg(F.collect_list("nro_oferta").alias("_bids"))
            .withColumn("_line", _line_int("nro_linea")))
    awards = (award_lines_df.where(F.col("nro_sicop").isNotNull())
              .withColumn("_line", _line_int("nro_linea"))
              .where(F.col("_line").isNotNull())
              .groupBy("nro_sicop", "_line")
              .agg(F.collect_list("nro_oferta").alias("_awards")))
    summary = (bids.join(requested, ["nro_sicop", "_line"], "inner")
                   .join(awards, ["nro_sicop", "_line"], "left"))
    return summary.select(
        "nro_sicop", "nro_linea",
        F.array_sort(repeat_elements(F.col("_bids"), F.col("m").cast("int"))).alias("ofertas"),
        F.when(F.col("_awards").isNotNull(), F.array_sort(
            repeat_elements(F.col("_awards"), F.col("m").cast("int")))).alias("adjudicadas"),
    )


LEDGER_COLUMNS = ["tipo", "nro_sicop", "nro_linea", "nro_oferta", "tipo_moneda", "total_dolar",
                  "total_crc", "cantidad_adjudicada", "precio_unitario_adjudicado", "descuento",
                  "iva", "otros_impuestos", "acarreos"]


def amount_ledger(award_lines_df: DataFrame, bid_lines_df: DataFrame) -> DataFrame:
    """Every award line and every bid line valued in US dollars and colones.

    Bid rows put their offered quantity and price under the award column
    names. Amounts are price x quantity - discount + taxes + freight in the
    line's currency, converted with the row's own rates (see
    ``functions.expressions``). No status filter applies.
    """
    def side(df: DataFrame, kind: str, qty: str, price: str) -> DataFrame:
        valued = df.select(
            F.lit(kind).alias("tipo"), "nro_sicop", "nro_linea", "nro_oferta", "tipo_moneda",
            to_double(qty).alias("cantidad_adjudicada"),
            to_double(price).alias("precio_unitario_adjudicado"),
            *[to_double(c).alias(c) for c in MONEY_TAIL])
        money = money_columns("precio_unitario_adjudicado", "cantidad_adjudicada")
        return valued.select(*[money[c].alias(c) if c in money else F.col(c)
                               for c in LEDGER_COLUMNS])

    awards = side(award_lines_df, "adjudicacion", "cantidad_adjudicada",
                  "precio_unitario_adjudicado")
    bids = side(bid_lines_df, "oferta", "cantidad_ofertada", "precio_unitario_ofertado")
    return awards.unionByName(bids)


def awarded_lines_report(tender_lines_df: DataFrame, award_lines_df: DataFrame) -> DataFrame:
    """What each tender line requested beside what was awarded on it.

    Inner join on tender and line number (compared as integers); a line in
    two lots repeats each award. Award lines without an act never match.
    """
    t = tender_lines_df.alias("t")
    a = award_lines_df.alias("a")
    joined = t.join(a, (F.col("t.nro_sicop") == F.col("a.nro_sicop"))
                    & (F.col("t.nro_linea") == _line_int("a.nro_linea")), "inner")
    requested = [
        "nro_sicop", ("nro_linea", "numero_linea"), ("nro_partida", "numero_partida"),
        "cantidad_solicitada", "precio_unitario_estimado", "tipo_moneda", "tipo_cambio_crc",
        "tipo_cambio_dolar", "codigo_identificacion", "subpartida_og", "cedula_institucion",
        "nro_procedimiento", "cod_unidad_compra", "nombre_unidad_compra", "tipo_procedimiento",
        "modalidad_procedimiento", "excepcion_cd", "descripcion",
    ]
    suffixed = {"tipo_moneda", "tipo_cambio_crc", "tipo_cambio_dolar"}
    award_cols = [c for c in award_lines_df.columns if c not in ("nro_sicop", "version", "nro_linea")]
    return joined.select(
        *[F.col(f"t.{c}") if isinstance(c, str) else F.col(f"t.{c[0]}").alias(c[1])
          for c in requested],
        *[F.col(f"a.{c}").alias(f"{c}_adjudicacion" if c in suffixed else c) for c in award_cols],
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw feeds registered as views).
# Each statement states a table's result directly from its definition, with
# the row-by-row joins and groupings that the Spark plans above avoid; the
# tests compare both. DuckDB keeps NULLs in list(), hence the FILTERs.
# --------------------------------------------------------------------------

TENDERS_SQL = """
SELECT p.nro_sicop, p.cedula_institucion, p.nro_procedimiento, p.cod_unidad_compra,
       p.nombre_unidad_compra, p.tipo_procedimiento, p.modalidad_procedimiento,
       p.excepcion_cd, p.descripcion, p.pago_adelantado_pymes,
       list({'nombre': f.nombre_funcionario, 'cedula': f.cedula_funcionario, 'rol': f.rol})
         AS funcionarios,
       s.nombre_institucion, s.nota, s.codigo AS codigo_hacienda, s.sector,
       p.fecha_publicacion, p.fecha_invitacion, p.fecha_inicio_recepcion,
       p.fecha_cierre_recepcion, p.fecha_apertura, p.fecha_limite_recursos
FROM procedimientos p
LEFT JOIN funcionariorol f ON p.nro_sicop = f.nro_sicop
LEFT JOIN sector_institucional s ON p.cedula_institucion = s.cedula
GROUP BY ALL
"""

CATALOG_ITEMS_SQL = """
SELECT i.codigo_identificacion, i.nombre_identificacion, i.aspectos_ambientales_sociales,
       i.codigo_clasificacion,
       list({'codigo': pb.codigo_producto, 'desc_bien_servicio': pb.desc_bien_servicio})
         AS productos
FROM identificacionbs i
LEFT JOIN productobs pb ON i.codigo_identificacion = pb.codigo_identificacion
GROUP BY ALL
"""

TENDER_LINES_SQL = f"""
WITH t AS ({TENDERS_SQL}), c AS ({CATALOG_ITEMS_SQL})
SELECT CAST(lp.nro_sicop AS VARCHAR) AS nro_sicop,
       CAST(lp.numero_linea AS INTEGER) AS nro_linea,
       CAST(lp.numero_partida AS INTEGER) AS nro_partida,
       CAST(trunc(lp.cantidad_solicitada) AS INTEGER) AS cantidad_solicitada,
       lp.precio_unitario_estimado, lp.tipo_moneda, lp.tipo_cambio_crc, lp.tipo_cambio_dolar,
       CAST(lp.codigo_identificacion AS VARCHAR) AS codigo_identificacion, lp.subpartida_og,
       CAST(t.cedula_institucion AS VARCHAR) AS cedula_institucion, t.nro_procedimiento,
       CAST(t.cod_unidad_compra AS VARCHAR) AS cod_unidad_compra, t.nombre_unidad_compra,
       t.tipo_procedimiento, t.modalidad_procedimiento, t.excepcion_cd, t.descripcion,
       coalesce(t.pago_adelantado_pymes = 'Y', false) AS pago_adelantado_pymes,
       t.funcionarios, t.nombre_institucion, t.nota,
       CAST(t.codigo_hacienda AS VARCHAR) AS codigo_hacienda, t.sector,
       t.fecha_publicacion, t.fecha_invitacion, t.fecha_inicio_recepcion,
       t.fecha_cierre_recepcion, t.fecha_apertura, t.fecha_limite_recursos,
       c.nombre_identificacion, c.aspectos_ambientales_sociales,
       CAST(c.codigo_clasificacion AS VARCHAR) AS codigo_clasificacion, c.productos
FROM lineasproc lp
LEFT JOIN t ON lp.nro_sicop = t.nro_sicop
LEFT JOIN c ON lp.codigo_identificacion = c.codigo_identificacion
"""

BID_LINES_SQL = """
WITH o AS (SELECT DISTINCT * FROM ofertas),
reps AS (
  SELECT cedula_proveedor,
         list({'cedula_representante': CAST(cedula_representante AS VARCHAR),
               'nombre_representante': nombre_representante,
               'tipo_representante': tipo_representante,
               'fecha_inscripcion': date_trunc('millisecond', fecha_inscripcion),
               'fecha_fin_presentacion': date_trunc('millisecond', fecha_fin_presentacion)})
           AS l
  FROM representantes GROUP BY cedula_proveedor),
cons AS (
  SELECT cedula_proveedor, list(CAST(nro_consorcio AS VARCHAR)) AS l
  FROM consorcios WHERE cedula_proveedor IS NOT NULL GROUP BY cedula_proveedor)
SELECT CAST(o.cedula_proveedor AS VARCHAR) AS cedula_proveedor, o.nro_oferta,
       CAST(o.nro_sicop AS VARCHAR) AS nro_sicop,
       CASE WHEN o.estado = 'Presentada' THEN true
            WHEN o.estado = 'No Presentada' THEN false END AS estado,
       CASE WHEN o.elegible = 'Sí' THEN true WHEN o.elegible = 'No' THEN false END AS elegible,
       CAST(o.nro_consorcio AS VARCHAR) AS nro_consorcio, o.fecha_presentacion,
       CAST(lo.nro_linea AS VARCHAR) AS nro_linea,
       CAST(lo.codigo_producto AS VARCHAR) AS codigo_producto,
       lo.cantidad_ofertada, lo.precio_unitario_ofertado, lo.tipo_moneda, lo.descuento, lo.iva,
       lo.otros_impuestos, lo.acarreos, lo.tipo_cambio_crc, lo.tipo_cambio_dolar,
       reps.l AS lista_de_representantes, cons.l AS lista_de_consorcios_del_proveedor
FROM o
LEFT JOIN lineasofertadas lo ON o.nro_oferta = lo.nro_oferta AND o.nro_sicop = lo.nro_sicop
LEFT JOIN reps ON o.cedula_proveedor = reps.cedula_proveedor
LEFT JOIN cons ON o.cedula_proveedor = cons.cedula_proveedor
"""

CONSORTIUM_MEMBERS_SQL = """
SELECT CAST(nro_consorcio AS VARCHAR) AS nro_consorcio,
       coalesce(list(CAST(cedula_proveedor AS VARCHAR))
                  FILTER (WHERE cedula_proveedor IS NOT NULL), []::VARCHAR[])
         AS lista_de_proveedores_del_consorcio
FROM consorcios GROUP BY 1
"""

AWARD_LINES_SQL = """
SELECT DISTINCT
       CAST(a.nro_sicop AS VARCHAR) AS nro_sicop, CAST(a.nro_acto AS VARCHAR) AS nro_acto,
       a.fecha_adj_firme, a.fecha_comunicacion,
       coalesce(a.permite_recursos = 'Si', false) AS permite_recursos,
       coalesce(a.desierto = 'Y', false) AS desierto,
       coalesce(a.es_valido = 'Y', false) AS es_valido,
       CAST(a.version AS VARCHAR) AS version,
       la.nro_oferta, CAST(la.nro_linea AS VARCHAR) AS nro_linea,
       CAST(la.cedula_proveedor AS VARCHAR) AS cedula_proveedor,
       CAST(la.cantidad_adjudicada AS VARCHAR) AS cantidad_adjudicada,
       la.precio_unitario_adjudicado, la.tipo_moneda, la.descuento, la.iva,
       la.otros_impuestos, la.acarreos, la.tipo_cambio_crc, la.tipo_cambio_dolar,
       CAST(pb.codigo_producto AS VARCHAR) AS codigo_producto
FROM lineasadjudicadas la
LEFT JOIN adjudicaciones a ON a.nro_sicop = la.nro_sicop AND a.nro_acto = la.nro_acto
LEFT JOIN productobs pb ON la.codigo_producto = pb.codigo_producto
"""

LINE_SUMMARY_SQL = f"""
WITH t AS ({TENDER_LINES_SQL}), b AS ({BID_LINES_SQL}), a AS ({AWARD_LINES_SQL}),
bo AS (
  SELECT t.nro_sicop, b.nro_linea,
         coalesce(list(b.nro_oferta) FILTER (WHERE b.nro_oferta IS NOT NULL), []::VARCHAR[])
           AS ofertas
  FROM t JOIN b ON t.nro_sicop = b.nro_sicop AND t.nro_linea = TRY_CAST(b.nro_linea AS INTEGER)
  GROUP BY ALL),
ao AS (
  SELECT t.nro_sicop, t.nro_linea,
         coalesce(list(a.nro_oferta) FILTER (WHERE a.nro_oferta IS NOT NULL), []::VARCHAR[])
           AS adjudicadas
  FROM t JOIN a ON t.nro_sicop = a.nro_sicop AND t.nro_linea = TRY_CAST(a.nro_linea AS INTEGER)
  GROUP BY ALL)
SELECT bo.nro_sicop, bo.nro_linea, bo.ofertas, ao.adjudicadas
FROM bo LEFT JOIN ao
  ON bo.nro_sicop = ao.nro_sicop AND TRY_CAST(bo.nro_linea AS INTEGER) = ao.nro_linea
"""

AMOUNT_LEDGER_SQL = f"""
WITH a AS ({AWARD_LINES_SQL}), b AS ({BID_LINES_SQL}),
rows AS (
  SELECT 'adjudicacion' AS tipo, nro_sicop, nro_linea, nro_oferta, tipo_moneda,
         TRY_CAST(cantidad_adjudicada AS DOUBLE) AS q, precio_unitario_adjudicado AS p,
         descuento, iva, otros_impuestos, acarreos, tipo_cambio_crc, tipo_cambio_dolar FROM a
  UNION ALL
  SELECT 'oferta', nro_sicop, nro_linea, nro_oferta, tipo_moneda,
         cantidad_ofertada, precio_unitario_ofertado,
         descuento, iva, otros_impuestos, acarreos, tipo_cambio_crc, tipo_cambio_dolar FROM b),
valued AS (SELECT *, p * q - descuento + iva + otros_impuestos + acarreos AS amount FROM rows)
SELECT tipo, nro_sicop, nro_linea, nro_oferta, tipo_moneda,
       CASE WHEN tipo_moneda = 'CRC' THEN amount / nullif(tipo_cambio_dolar, 0)
            ELSE amount END AS total_dolar,
       CASE WHEN tipo_moneda = 'USD' THEN amount * tipo_cambio_crc ELSE amount END AS total_crc,
       q AS cantidad_adjudicada, p AS precio_unitario_adjudicado,
       descuento, iva, otros_impuestos, acarreos
FROM valued
"""

AWARDED_LINES_REPORT_SQL = f"""
WITH t AS ({TENDER_LINES_SQL}), a AS ({AWARD_LINES_SQL})
SELECT t.nro_sicop, t.nro_linea AS numero_linea, t.nro_partida AS numero_partida,
       t.cantidad_solicitada, t.precio_unitario_estimado, t.tipo_moneda, t.tipo_cambio_crc,
       t.tipo_cambio_dolar, t.codigo_identificacion, t.subpartida_og, t.cedula_institucion,
       t.nro_procedimiento, t.cod_unidad_compra, t.nombre_unidad_compra, t.tipo_procedimiento,
       t.modalidad_procedimiento, t.excepcion_cd, t.descripcion,
       a.nro_acto, a.fecha_adj_firme, a.fecha_comunicacion, a.permite_recursos, a.desierto,
       a.es_valido, a.nro_oferta, a.cedula_proveedor, a.cantidad_adjudicada,
       a.precio_unitario_adjudicado, a.tipo_moneda AS tipo_moneda_adjudicacion, a.descuento,
       a.iva, a.otros_impuestos, a.acarreos, a.tipo_cambio_crc AS tipo_cambio_crc_adjudicacion,
       a.tipo_cambio_dolar AS tipo_cambio_dolar_adjudicacion, a.codigo_producto
FROM t JOIN a ON t.nro_sicop = a.nro_sicop AND t.nro_linea = TRY_CAST(a.nro_linea AS INTEGER)
"""
