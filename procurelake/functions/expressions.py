"""Column expressions shared by the warehouse jobs.

All but ``fold_accents`` are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact flag tokens used by the source systems. Matching is exact: no trimming,
# no case folding, accents matter.
AWARD_APPEAL_TRUE = "Si"          # adjudicaciones.permite_recursos
YES_TOKEN = "Y"                   # desierto, es_valido, pago_adelantado_pymes
BID_SUBMITTED = ("Presentada", "No Presentada")   # ofertas.estado: true, false
BID_ELIGIBLE = ("Sí", "No")                       # ofertas.elegible: true, false

# Canonical currency tokens that the conversion rules recognise.
COLONES = "CRC"
DOLLARS = "USD"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_two_valued(c: str | Column, true_token: str) -> Column:
    """True only for the exact token; anything else, NULL included, is false."""
    return col_(c).eqNullSafe(F.lit(true_token))


def flag_three_valued(c: str | Column, true_token: str, false_token: str) -> Column:
    """True for one exact token, false for another, NULL for anything else."""
    c = col_(c)
    return (F.when(c == F.lit(true_token), F.lit(True))
            .when(c == F.lit(false_token), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def id_text(c: str | Column) -> Column:
    """An identifier as text: integral ids print as plain decimal digits."""
    return col_(c).cast("string")


def to_int_truncated(c: str | Column) -> Column:
    """Numeric or numeric text to int, truncating toward zero (2.7 -> 2).

    Goes through double so that text such as '2.7' is accepted; values that do
    not parse or do not fit an int become NULL instead of failing the job.
    """
    return col_(c).try_cast("double").try_cast("int")


def to_double(c: str | Column) -> Column:
    """Numeric or numeric text to double; unparseable text becomes NULL."""
    return col_(c).try_cast("double")


def line_amount(price: str | Column, quantity: str | Column, discount: str | Column,
                vat: str | Column, other_taxes: str | Column, freight: str | Column) -> Column:
    """price x quantity - discount + VAT + other taxes + freight.

    Discount, taxes and freight are absolute amounts. Any NULL term makes the
    amount NULL; nothing is rounded. The operand order is fixed so results are
    reproducible bit for bit.
    """
    return (col_(price) * col_(quantity) - col_(discount) + col_(vat)
            + col_(other_taxes) + col_(freight))


def total_dollars(amount: Column, currency: str | Column, colones_per_dollar: str | Column) -> Column:
    """Amount in US dollars: exact 'CRC' amounts are divided by the row's
    colones-per-dollar rate (NULL when that rate is 0 or NULL); every other
    currency token, NULL included, passes through unconverted."""
    return F.when(col_(currency) == F.lit(COLONES),
                  F.try_divide(amount, col_(colones_per_dollar))).otherwise(amount)


def total_colones(amount: Column, currency: str | Column, colones_rate: str | Column) -> Column:
    """Amount in colones: exact 'USD' amounts are multiplied by the row's rate;
    every other currency token, NULL included, passes through unconverted."""
    return F.when(col_(currency) == F.lit(DOLLARS),
                  amount * col_(colones_rate)).otherwise(amount)


def money_columns(price: str, quantity: str, prefix: str = "") -> dict[str, Column]:
    """total_dolar / total_crc for a row carrying the standard money columns."""
    amount = line_amount(price, quantity, f"{prefix}descuento", f"{prefix}iva",
                         f"{prefix}otros_impuestos", f"{prefix}acarreos")
    return {
        "total_dolar": total_dollars(amount, f"{prefix}tipo_moneda", f"{prefix}tipo_cambio_dolar"),
        "total_crc": total_colones(amount, f"{prefix}tipo_moneda", f"{prefix}tipo_cambio_crc"),
    }


def truncate_to_millis(c: str | Column) -> Column:
    """Timestamp truncated to millisecond precision."""
    return F.date_trunc("millisecond", col_(c))


@F.pandas_udf(T.StringType())
def _strip_marks(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda t: None if t is None else "".join(
            ch for ch in unicodedata.normalize("NFD", t) if not unicodedata.combining(ch)),
        na_action="ignore")


def fold_accents(c: str | Column) -> Column:
    """Lower-cased text with accents removed.

    Canonical decomposition (NFD) splits accented letters into a base letter
    plus combining marks, which are dropped. Spark SQL has no Unicode
    normalisation function, so this one step runs as an Arrow-batched pandas
    UDF; lower-casing stays in the JVM.
    """
    return F.lower(_strip_marks(col_(c)))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in fractional days of 86,400 seconds."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(86_400_000_000.0)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in fractional hours."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(3_600_000_000.0)
