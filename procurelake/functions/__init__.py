"""Column-level functions: flag decoding, money arithmetic, tolerant casts."""

from procurelake.functions.expressions import (
    days_between, flag_three_valued, flag_two_valued, fold_accents, hours_between,
    id_text, line_amount, money_columns, to_double, to_int_truncated, total_colones,
    total_dollars, truncate_to_millis,
)
