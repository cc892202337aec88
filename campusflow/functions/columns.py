"""Column expressions shared by every layer.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Parsing uses ``try_cast`` behind a pattern test: under ANSI mode a plain cast
of bad text raises, and the raw logs are known to hold bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
OPEN_END = "9999-12-31"

# Registration channel codes and their names.
REGSOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
REGSOURCE_OTHER = "other"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c: Column | str, dtype: str = "bigint") -> Column:
    """Trimmed text read as a whole number; anything else, NULL included, is NULL."""
    t = F.trim(_c(c).cast("string"))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def parse_int_default0(c: Column | str, dtype: str = "int") -> Column:
    """JSON integer field: missing, null or empty gives 0; non-numeric text gives NULL."""
    t = F.trim(_c(c))
    return (F.when(t.isNull() | (t == ""), F.lit(0).cast(dtype))
            .when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype)))


def parse_money(c: Column | str) -> Column:
    """Trimmed text as exact decimal(18,4), else NULL."""
    return F.trim(_c(c)).try_cast("decimal(18,4)")


def parse_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a timestamp without zone, else NULL; the session's zone plays no part."""
    t = F.trim(_c(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def round_score(c: Column | str) -> Column:
    """Text or number rounded half away from zero to one decimal; NULL if not a number."""
    return F.trim(_c(c).cast("string")).try_cast("decimal(10,1)")


def round_score_default0(c: Column | str) -> Column:
    """Like round_score, but missing, null or empty gives 0.0."""
    t = F.trim(_c(c))
    return F.when(t.isNull() | (t == ""), F.lit(0).cast("decimal(10,1)")).otherwise(
        t.try_cast("decimal(10,1)"))


def mask_name(c: Column | str) -> Column:
    """First character followed by 'xx'; NULL for a NULL or empty name."""
    c = _c(c)
    return F.when(F.length(c) > 0, F.concat(F.substring(c, 1, 1), F.lit("xx")))


def mask_phone(c: Column | str) -> Column:
    """Characters 1-3, six stars, characters 8-11; NULL when shorter than 11."""
    c = _c(c)
    return F.when(F.length(c) >= 11,
                  F.concat(F.substring(c, 1, 3), F.lit("******"), F.substring(c, 8, 4)))


def mask_password() -> Column:
    """The stored password is always six stars; the input is never read."""
    return F.lit("******")


def decode_regsource(c: Column | str) -> Column:
    """Registration channel code to its name; anything else, NULL included, is 'other'."""
    c = _c(c)
    expr = None
    for code, name in REGSOURCE_NAMES.items():
        expr = (F.when(c == code, name) if expr is None else expr.when(c == code, name))
    return expr.otherwise(REGSOURCE_OTHER)


def day_to_iso(c: Column | str) -> Column:
    """yyyyMMdd text to yyyy-MM-dd text."""
    return F.date_format(F.to_date(_c(c), "yyyyMMdd"), "yyyy-MM-dd")


def score_segment(c: Column | str) -> Column:
    """Score band: [0,20], (20,40], (40,60], (60,80], (80,100]; otherwise NULL."""
    c = _c(c)
    return (F.when((c >= 0) & (c <= 20), "0-20")
            .when((c > 20) & (c <= 40), "20-40")
            .when((c > 40) & (c <= 60), "40-60")
            .when((c > 60) & (c <= 80), "60-80")
            .when((c > 80) & (c <= 100), "80-100"))


def contents(columns: list[str]) -> list[Column]:
    """Aggregates ``n`` and ``sum``, the number of rows and the sum of their hashes: they change when rows come, go or change.

    Hashes skip NULLs, so where they stand is hashed too.
    """
    row = F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
    return [F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("sum")]


def row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row.  Hashes skip NULLs, so which values are NULL is hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def exact_ratio(num: Column | str, den: Column | str, scale: int = 2,
                dtype: str = "decimal(4,2)") -> Column:
    """num / den rounded half up to ``scale`` places, computed in exact decimals."""
    n = _c(num).cast("decimal(20,0)")
    d = _c(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast(dtype)


def exact_mean(total: Column | str, count: Column | str, scale: int = 1,
               dtype: str = "decimal(10,1)") -> Column:
    """total / count rounded half away from zero, for groups of any size; ``total`` has at most ``scale`` decimal places.

    Whole numbers are divided, so there is no quotient to round twice.
    """
    t = (_c(total) * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = _c(count).cast("decimal(38,0)")
    size = F.call_function("div", F.abs(t) * 2 + n, F.when(n > 0, n) * 2)
    return (F.signum(t).cast("int") * size.cast("decimal(27,0)") / F.lit(10 ** scale)).cast(dtype)
