"""Display formats for report columns, as native column expressions.

Brazilian currency uses '.' between thousands and ',' before the cents;
percentages carry a sign and a decimal comma; large counts are compacted to
K and M. ``format_number`` rounds the way Python's format mini-language does
on the same values, so reports match the numbers shown elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_br(amount: Column) -> Column:
    """'R$ 1.234.567,89'; 'R$ -5,00' for negatives; NULL gives 'R$ 0,00'."""
    text = F.translate(F.format_number(amount.cast("double"), 2), ",.", ".,")
    return F.coalesce(F.concat(F.lit("R$ "), text), F.lit("R$ 0,00"))


def signed_percent(value: Column, decimals: int = 1) -> Column:
    """'+12,3%' / '-4,0%' with a decimal comma; NULL gives '0,0%'."""
    number = F.regexp_replace(F.format_number(value.cast("double"), decimals), ",", "")
    signed = F.when(F.startswith(number, F.lit("-")), number) \
        .otherwise(F.concat(F.lit("+"), number))
    zero = "0," + "0" * decimals + "%" if decimals else "0%"
    return F.coalesce(F.concat(F.translate(signed, ".", ","), F.lit("%")), F.lit(zero))


def compact_count(value: Column) -> Column:
    """'2.5M' from a million, '1.5K' from a thousand, else the integer; NULL gives '0'."""
    x = value.cast("double")

    def one_decimal(v: Column) -> Column:
        return F.regexp_replace(F.format_number(v, 1), ",", "")

    return (F.when(x.isNull(), F.lit("0"))
            .when(x >= 1_000_000, F.concat(one_decimal(x / 1_000_000), F.lit("M")))
            .when(x >= 1_000, F.concat(one_decimal(x / 1_000), F.lit("K")))
            .otherwise(F.regexp_replace(F.format_number(x, 0), ",", "")))


def turnover(value: Column) -> Column:
    """Stock turnover as '1.23x'."""
    return F.concat(F.regexp_replace(F.format_number(value.cast("double"), 2), ",", ""),
                    F.lit("x"))


def days_text(value: Column) -> Column:
    """'4.2 dias'."""
    return F.concat(F.regexp_replace(F.format_number(value.cast("double"), 1), ",", ""),
                    F.lit(" dias"))


def percent_text(value: Column) -> Column:
    """'37.5%'."""
    return F.concat(F.regexp_replace(F.format_number(value.cast("double"), 1), ",", ""),
                    F.lit("%"))
