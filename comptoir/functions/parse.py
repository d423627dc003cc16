"""Parsing of delivered text into dates and exact decimals.

Bad values become null instead of failing the job: every parser checks the text
against an exact pattern first and then uses a ``try_`` conversion, which also
rejects impossible calendar dates such as 2023-02-30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from comptoir.functions.text import clean_text, sql_clean

# Accepted date layouts: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss (time dropped), dd/MM/yyyy.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
FRENCH_DATE = r"^\d{2}/\d{2}/\d{4}$"
# Amounts: optional minus, digits, optionally a point and one or two decimals.
AMOUNT = r"^-?\d+(\.\d{1,2})?$"
# Rates: as amounts, with up to four decimals.
RATE = r"^-?\d+(\.\d{1,4})?$"

AMOUNT_TYPE = DecimalType(18, 2)
RATE_TYPE = DecimalType(9, 4)


def stripped_date(s: Column) -> Column:
    """Date from text without outer white space in one of the accepted layouts, else null."""
    return (F.when(s.rlike(ISO_DATE), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
            .when(s.rlike(FRENCH_DATE), F.try_to_date(s, "dd/MM/yyyy")))


def parse_date(text: Column) -> Column:
    return stripped_date(clean_text(text))


def parse_decimal(text: Column, pattern: str, dtype: DecimalType) -> Column:
    s = clean_text(text)
    return F.when(s.rlike(pattern), s.try_cast(dtype))


def stripped_amount(s: Column) -> Column:
    """``parse_amount`` of text without outer white space."""
    return F.when(s.rlike(AMOUNT), s.try_cast(AMOUNT_TYPE))


def parse_amount(text: Column) -> Column:
    """Exact euro amount, decimal(18,2); a decimal comma or junk gives null."""
    return parse_decimal(text, AMOUNT, AMOUNT_TYPE)


def parse_rate(text: Column) -> Column:
    """Interest rate in percent, decimal(9,4)."""
    return parse_decimal(text, RATE, RATE_TYPE)


def exact_sum(c: str | Column) -> Column:
    """Sum of a decimal column returned as double, 0 when there is nothing to add.

    Summing decimals keeps the total exact; only the final value is converted.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("double")


def month_start(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")


# The same parsers written for DuckDB, used by the reference SQL of the queries.
def sql_parse_date(expr: str) -> str:
    s = sql_clean(expr)
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
            f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({s}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END")


def sql_parse_decimal(expr: str, decimals: int, dtype: str) -> str:
    s = sql_clean(expr)
    return f"CASE WHEN regexp_full_match({s}, '-?\\d+(\\.\\d{{1,{decimals}}})?') THEN TRY_CAST({s} AS {dtype}) END"


def sql_parse_amount(expr: str) -> str:
    return sql_parse_decimal(expr, 2, "DECIMAL(18,2)")


def sql_parse_rate(expr: str) -> str:
    return sql_parse_decimal(expr, 4, "DECIMAL(9,4)")
