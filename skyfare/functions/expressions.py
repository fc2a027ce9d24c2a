"""Scalar and aggregate column expressions.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.schemas import PRICE


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- durations

def duration_minutes(text) -> Column:
    """Minutes of an ISO-8601-like duration text.

    60 x the first digit run directly before ``H`` plus the first digit run
    directly before ``M``; days and seconds are ignored, so ``P1DT2H30M`` is
    150 and ``PT1.5H`` is 300.  Empty or NULL text gives 0.
    """
    text = col(text)
    hours = F.coalesce(F.regexp_extract(text, r"(\d+)H", 1).try_cast("bigint"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(text, r"(\d+)M", 1).try_cast("bigint"), F.lit(0))
    return F.coalesce((hours * 60 + minutes).try_cast("int"), F.lit(0))


def duration_readable(text) -> Column:
    """True when every ``H`` or ``M`` present in the text has a digit right before one of them."""
    text = col(text)
    h_ok = (~text.contains("H")) | text.rlike(r"\dH")
    m_ok = (~text.contains("M")) | text.rlike(r"\dM")
    return F.coalesce(h_ok & m_ok, F.lit(True))


# ------------------------------------------------------------------- labels

def route_key(origin="origin_iata", destination="destination_iata") -> Column:
    """``LHR-JFK``: the key thresholds are matched on, codes used exactly as stored."""
    return F.concat(col(origin), F.lit("-"), col(destination))


def route_label(origin="origin_iata", destination="destination_iata") -> Column:
    """``LHR to JFK``."""
    return F.concat(col(origin), F.lit(" to "), col(destination))


def money_text(currency, amount) -> Column:
    """``GBP 480.00``: two decimals, no thousands separator; NULL when the amount is NULL."""
    amount = col(amount).cast(PRICE).cast("string")
    return F.when(amount.isNotNull(), F.concat(F.coalesce(col(currency), F.lit("")), F.lit(" "), amount))


# ------------------------------------------------------------- time buckets

def minute_bucket(ts) -> Column:
    """``ts`` truncated to the minute, kept zoneless."""
    return F.date_trunc("minute", col(ts)).cast("timestamp_ntz")


# ----------------------------------------------------------------- rounding

def cents_sum(price) -> Column:
    """Exact sum of a DECIMAL(12,2) column in whole cents (DECIMAL(38,0))."""
    return F.sum((col(price) * 100).cast("decimal(22,0)"))


def with_rounded_mean(df: DataFrame, cents_col: str, count_col: str, out: str) -> DataFrame:
    """Add ``out`` = cents_col / count_col rounded once, half away from zero, to 2 places.

    ``round(avg(x), 2)`` rounds twice (first to the scale of ``avg``) and can
    come out a cent high; integer division on the cent sum does not.  NULL
    when the count is 0.
    """
    rounded = F.expr(
        f"CASE WHEN `{count_col}` > 0 THEN "
        f"sign(`{cents_col}`) * ((2 * abs(`{cents_col}`) + `{count_col}`) div (2 * `{count_col}`)) END"
    )
    return df.withColumn(out, (rounded.cast("decimal(20,0)") / 100).cast(PRICE))


def rounded_mean_agg(df_grouped, keys: list, price: str, out: str, extra: list | None = None) -> DataFrame:
    """groupBy(keys).agg(extra..., exact mean of ``price`` rounded to cents as ``out``)."""
    tmp_s, tmp_n = f"__{out}_cents", f"__{out}_n"
    aggs = list(extra or []) + [cents_sum(price).alias(tmp_s), F.count(price).alias(tmp_n)]
    res = df_grouped.groupBy(*keys).agg(*aggs)
    return with_rounded_mean(res, tmp_s, tmp_n, out).drop(tmp_s, tmp_n)


# --------------------------------------------------------------- file names

FILE_NAME_PATTERN = r"^(.*)_(.*)_(\d{4}-\d{2}-\d{2})_(\d{8}_\d{6})\.json$"
STRICT_FILE_NAME_PATTERN = r"^([A-Z]{3})_([A-Z]{3})_(\d{4}-\d{2}-\d{2})_(\d{8}_\d{6})\.json$"


def archive_file_name(origin, destination, departure_date, fetched_at) -> Column:
    """``ORIGIN_DEST_YYYY-MM-DD_YYYYMMDD_HHMMSS.json`` from the request and its UTC fetch time."""
    return F.concat(
        col(origin), F.lit("_"), col(destination), F.lit("_"),
        F.date_format(col(departure_date), "yyyy-MM-dd"), F.lit("_"),
        F.date_format(col(fetched_at), "yyyyMMdd_HHmmss"), F.lit(".json"),
    )


def parse_archive_file_name(name) -> dict:
    """Request origin, destination, departure date and fetch time encoded in an archive name."""
    name = col(name)
    matches = name.rlike(FILE_NAME_PATTERN)

    def part(i):
        return F.when(matches, F.regexp_extract(name, FILE_NAME_PATTERN, i))

    return {
        "request_origin": part(1),
        "request_destination": part(2),
        "departure_date": F.try_to_timestamp(part(3), F.lit("yyyy-MM-dd")).cast("date"),
        "fetched_at": F.try_to_timestamp(part(4), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz"),
    }
