"""Pay text to monthly figures.

Rules, first match wins, anchored at the start only so trailing text such as
'以上' (or more) is ignored; ASCII commas are removed first and every Unicode
decimal digit counts as a digit:

* null, empty or exactly '待遇面議' (negotiable): no figures, note '無薪資資訊'
* '月薪A元' / '月薪A~B元' (monthly): A, B
* '年薪A元' / '年薪A~B元' (annual): A div 12, B div 12
* '時薪A元' (hourly): A x 8 hours x 22 days
* '日薪A元' (daily): A x 22 days
* anything else: no figures, note '無法解析薪資格式'

The average is (min + max) / 2 when max is present and non-zero, else min.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEGOTIABLE = "待遇面議"
NOTE_NO_INFO = "無薪資資訊"
NOTE_MINIMUM = "最低保證薪資"
NOTE_ANNUAL = "年薪轉換為月薪"
NOTE_HOURLY = "推估（時薪 × 8小時 × 22天）"
NOTE_DAILY = "推估（日薪 × 22天）"
NOTE_UNPARSED = "無法解析薪資格式"

HOURS_PER_DAY = 8
DAYS_PER_MONTH = 22
MONTHS_PER_YEAR = 12


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, for ``translate``."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_map()

#: One anchored pattern for all four pay kinds: kind character, first amount, optional
#: second amount. Hourly and daily pay with a second amount (a range) is not parsed.
_PAY = r"^([月年時日])薪([0-9]+)(?:~([0-9]+))?元"
MONTHLY, ANNUAL, HOURLY, DAILY = "月", "年", "時", "日"

def ascii_digits(col: Column) -> Column:
    """Rewrite any Unicode decimal digit as its ASCII digit."""
    return F.translate(col, DIGITS_FROM, DIGITS_TO)


def salary_columns(raw: Column, text: Column) -> dict[str, Column]:
    """min, max, avg and note from raw pay text and its digit-normalised, comma-free form.

    ``text`` must be a column reference (computed once upstream), so the
    digit translation runs once per row however often the rules read it.
    """
    kind = F.regexp_extract(text, _PAY, 1)
    a_txt = F.regexp_extract(text, _PAY, 2)
    b_txt = F.regexp_extract(text, _PAY, 3)
    a = F.when(a_txt != "", a_txt).try_cast("bigint")
    b = F.when(b_txt != "", b_txt).try_cast("bigint")
    has_b = b_txt != ""

    no_info = raw.isNull() | (raw == "") | (raw == NEGOTIABLE)
    monthly = kind == MONTHLY
    annual = kind == ANNUAL
    hourly = (kind == HOURLY) & ~has_b
    daily = (kind == DAILY) & ~has_b

    def per_month(yearly: Column) -> Column:
        # Exact integer division (decimal avoids double rounding on huge amounts).
        return F.floor(yearly.cast("decimal(20,0)") / MONTHS_PER_YEAR)

    lo = (F.when(no_info, None)
          .when(monthly, a)
          .when(annual, per_month(a))
          .when(hourly, F.try_multiply(a, F.lit(HOURS_PER_DAY * DAYS_PER_MONTH)))
          .when(daily, F.try_multiply(a, F.lit(DAYS_PER_MONTH)))).cast("bigint")
    hi = (F.when(no_info, None)
          .when(monthly, b)
          .when(annual, per_month(b))).cast("bigint")
    note = (F.when(no_info, NOTE_NO_INFO)
            .when(monthly, F.when(b.isNotNull() & (b != 0), "").otherwise(NOTE_MINIMUM))
            .when(annual, NOTE_ANNUAL)
            .when(hourly, NOTE_HOURLY)
            .when(daily, NOTE_DAILY)
            .otherwise(NOTE_UNPARSED))
    return {"salary_min": lo, "salary_max": hi, "salary_note": note}


def pay_text(raw: Column) -> Column:
    """Pay text with every decimal digit in ASCII and ASCII commas removed."""
    return F.regexp_replace(ascii_digits(raw), ",", "")


def normalize_salaries(df: DataFrame, col: str = "salary") -> DataFrame:
    """Add salary_min, salary_max (bigint), salary_avg (double) and salary_note from ``col``.

    Runs on the raw text, before absent markers are nulled, because 'N/A'
    and null get different notes.
    """
    staged = df.withColumn("_pay_text", pay_text(F.col(col)))
    staged = staged.withColumns(salary_columns(F.col(col), F.col("_pay_text")))
    lo, hi = F.col("salary_min"), F.col("salary_max")
    avg = F.when(hi.isNotNull() & (hi != 0), (lo.cast("double") + hi.cast("double")) / 2) \
        .otherwise(lo.cast("double"))
    out = staged.withColumn("salary_avg", avg).drop("_pay_text")
    return out.select(*df.columns, "salary_min", "salary_max", "salary_avg", "salary_note")
