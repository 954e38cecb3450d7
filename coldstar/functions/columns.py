"""Scalar column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weekly check-in key is "H-D": hour 0-23 without a leading zero, a dash, day 0-6 (0 is Sunday).
CHECKIN_KEY_PATTERN = r"^([0-9]|1[0-9]|2[0-3])-([0-6])\z"

# Inclusive hour bands of a day, and the two day groups, used for day parts.
HOUR_BANDS = (
    ("early_mrng", 0, 6),
    ("mrng", 7, 10),
    ("midday", 11, 13),
    ("afternoon", 14, 16),
    ("evening", 17, 20),
    ("night", 21, 23),
)
DAY_GROUPS = (("weekday", (1, 2, 3, 4, 5)), ("weekend", (0, 6)))

DAYPART_COLUMNS = tuple(f"{g}_{b}" for g, _ in DAY_GROUPS for b, _, _ in HOUR_BANDS)

# Compass words a street address may name, by flag.
COMPASS_WORDS = {
    "b_strt_east": ("e", "east"),
    "b_strt_west": ("w", "west"),
    "b_strt_north": ("n", "north"),
    "b_strt_south": ("s", "south"),
}

FLAG_PREFIX = "b_categories_"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for NULL and for NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~is_missing(c), c)


def clip(c: str | Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Clamp to [lo, hi]; NULL and NaN become NULL instead of a bound."""
    c = col(c)
    return (
        F.when(is_missing(c), F.lit(None).cast("double"))
        .when(c < lo, F.lit(float(lo)))
        .when(c > hi, F.lit(float(hi)))
        .otherwise(c.cast("double"))
    )


def next_whole_star(c: str | Column, cap: int = 5) -> Column:
    """Integer part (towards zero) plus one, capped; 3.0 gives 4, not 3."""
    c = col(c)
    bounded = F.greatest(F.least(c, F.lit(float(cap))), F.lit(-1.0e15))
    whole = F.when(bounded >= 0, F.floor(bounded)).otherwise(F.ceil(bounded))
    return F.when(~is_missing(c), F.least(whole + 1, F.lit(cap)).cast("bigint"))


def md5_fraction(c: str | Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 string, scaled to [0, 1)."""
    head = F.substring(F.md5(col(c)), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(16**8))


def last_address_token(address: str | Column) -> Column:
    return F.substring_index(col(address), " ", -1)


def postcode(address: str | Column) -> Column:
    """Last space-separated token of an address when it is all ASCII digits."""
    tok = last_address_token(address)
    return F.when(tok.rlike(r"^[0-9]+\z"), tok)


def postcode_or_unknown(address: str | Column) -> Column:
    return F.coalesce(postcode(address), F.lit("unknown"))


def numeric_postcode(address: str | Column) -> Column:
    """The postcode of an address as a number, NULL without one."""
    return _digits_to_long(postcode(address))


def query_postcode(zip_code: str | Column) -> Column:
    """A query's postcode: trimmed, all digits, as a number; otherwise NULL."""
    z = F.trim(col(zip_code))
    return _digits_to_long(F.when(z.rlike(r"^[0-9]+\z"), z))


def _digits_to_long(c: Column) -> Column:
    # Leading zeros don't count; a number beyond a long is no postcode.
    return F.regexp_replace(c, "^0+(?=[0-9])", "").try_cast("bigint")


def ascii_lower(c: str | Column) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(col(c), string.ascii_uppercase, string.ascii_lowercase)


def letter_tokens(text: str | Column, min_length: int = 3) -> Column:
    """Runs of a-z after ASCII lower-casing, shorter runs dropped."""
    parts = F.split(ascii_lower(text), "[^a-z]+")
    return F.filter(parts, lambda t: F.length(t) >= min_length)


def category_flag_name(category: str | Column) -> Column:
    """Column-safe flag name of a category: prefix plus lower-cased a-z and 0-9."""
    return F.concat(
        F.lit(FLAG_PREFIX), F.regexp_replace(F.lower(col(category)), "[^a-z0-9]", "")
    )


def checkin_slots(info: str | Column) -> Column:
    """Valid (hour, day, n) entries of a check-in map; malformed keys dropped."""
    entries = F.transform(
        F.map_entries(col(info)),
        lambda e: F.struct(
            F.regexp_extract(e["key"], CHECKIN_KEY_PATTERN, 1).alias("h"),
            F.regexp_extract(e["key"], CHECKIN_KEY_PATTERN, 2).alias("d"),
            F.coalesce(e["value"], F.lit(0)).cast("bigint").alias("n"),
        ),
    )
    typed = F.transform(
        F.filter(entries, lambda e: e["h"] != ""),
        lambda e: F.struct(
            e["h"].cast("int").alias("hour"), e["d"].cast("int").alias("day"), e["n"].alias("n")
        ),
    )
    return F.filter(
        typed, lambda e: (e["hour"] <= 23) & (e["day"] <= 6)
    )


def sum_slots(slots: Column, predicate=None) -> Column:
    """Sum of the counts of check-in slots, optionally of those matching."""
    chosen = slots if predicate is None else F.filter(slots, predicate)
    return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda acc, e: acc + e["n"])


def checkin_total(info: str | Column) -> Column:
    """Sum of every count of a check-in map, whatever its keys; NULL counts as 0."""
    return F.aggregate(
        F.map_values(col(info)),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + F.coalesce(v, F.lit(0)).cast("bigint"),
    )


def daypart_columns(info: str | Column) -> list[Column]:
    """The twelve day-part sums of a check-in map, in ``DAYPART_COLUMNS`` order."""
    slots = checkin_slots(info)
    out = []
    for group, days in DAY_GROUPS:
        for band, lo, hi in HOUR_BANDS:
            out.append(sum_slots(slots, _in_part(days, lo, hi)).alias(f"{group}_{band}"))
    return out


def _in_part(days, lo, hi):
    def pred(e):
        return e["day"].isin(*days) & (e["hour"] >= lo) & (e["hour"] <= hi)

    return pred


def _is_one_of(words):
    def pred(w):
        return w.isin(*words)

    return pred


def compass_flags(address: str | Column) -> list[Column]:
    """Four 0/1 flags: does some ASCII-letter word of the address name a direction."""
    words = F.transform(
        F.regexp_extract_all(F.coalesce(col(address), F.lit("")), F.lit("[A-Za-z]+"), 0),
        lambda w: F.lower(w),
    )
    return [
        F.exists(words, _is_one_of(ws)).cast("int").alias(name)
        for name, ws in COMPASS_WORDS.items()
    ]


def bool_to_int(c: str | Column) -> Column:
    return col(c).cast("int")
