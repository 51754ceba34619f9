"""Column expressions used across the jobs; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def strip_space(c: Column) -> Column:
    """Remove white space (spaces, tabs, carriage returns, line ends) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def upper_ascii(c: Column) -> Column:
    """Upper-case ASCII letters only, leaving every other character as is."""
    return F.translate(c, _LOWER, _UPPER)


def highest_layer(layers: Column) -> Column:
    """Label of the highest protocol layer.

    The last layer, upper-cased; when it starts with ``DATA`` and a layer
    precedes it, that one instead. The step back happens once, so a list
    ending in ``data, data`` still gives ``DATA``.
    """
    last = upper_ascii(F.try_element_at(layers, F.lit(-1)))
    previous = upper_ascii(F.try_element_at(layers, F.lit(-2)))
    return F.when(last.startswith("DATA") & (F.size(layers) > 1), previous).otherwise(last)


def pair_key(src: Column, dst: Column) -> Column:
    """Directed address pair text ``src -> dst``."""
    return F.concat(src, F.lit(" -> "), dst)


def pair_parts(pair: Column) -> tuple[Column, Column]:
    """Source and destination of a pair text, split at the first ``' -> '``."""
    parts = F.split(pair, " -> ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def is_internal(prefix: str, loose_dst: bool = False) -> Column:
    """Internal traffic: both addresses carry the prefix, or the packet is ARP.

    Prefix tests are literal; with ``loose_dst`` the destination test reads
    the prefix as a regular expression anchored at the start, as the original
    ingest did.
    """
    src_ok = F.col("src_address").startswith(prefix)
    if loose_dst:
        dst_ok = F.col("dst_address").rlike("^" + prefix)
    else:
        dst_ok = F.col("dst_address").startswith(prefix)
    return (src_ok & dst_ok) | F.col("protocol").startswith("ARP")


def http_error_class(response: Column, float_codes_only: bool = False) -> Column:
    """``'5xx'`` or ``'4xx'`` for an HTTP error code written as ``404`` or ``404.0``."""
    suffix = r"\.0" if float_codes_only else r"(\.0)?"
    return (
        F.when(response.rlike(f"^5[0-9]{{2}}{suffix}$"), F.lit("5xx"))
        .when(response.rlike(f"^4[0-9]{{2}}{suffix}$"), F.lit("4xx"))
    )


def is_unusual_method(method: Column, usual: tuple[str, ...]) -> Column:
    """True for a request method that is none of ``usual`` (exact, case-sensitive)."""
    return ~method.isin(*usual)


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the left-closed tumbling window holding ``ts``, aligned to the epoch."""
    return F.window(ts, f"{seconds} seconds").start


def interval_seconds(seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def null_counted_distinct(c: Column) -> Column:
    """Distinct values of ``c`` where null counts as one more value."""
    return F.count_distinct(c) + F.max(c.isNull().cast("long"))


def round_half_even_hundredths(p: Column) -> Column:
    """``p`` rounded to two decimal places, half to even, on its exact binary value.

    ``p * 100`` is split into its rounded double and the exact rounding error
    (Dekker's product; 100 needs only seven bits, so each partial product is
    exact). Only when the double product lands exactly on a half does the
    error decide the direction. Returns the number of hundredths.
    """
    q = p * F.lit(100.0)
    c = p * F.lit(134217729.0)
    hi = c - (c - p)
    lo = p - hi
    err = (hi * F.lit(100.0) - q) + lo * F.lit(100.0)
    fl = F.floor(q).cast("double")
    tie = (q - fl) == F.lit(0.5)
    return F.when(tie & (err > 0), fl + 1).when(tie & (err < 0), fl).otherwise(F.rint(q))


def percent_text(v: Column) -> Column:
    """``v * 100`` rounded to two places, half to even, as the shortest decimal text.

    The text keeps at least one digit after the point: ``40.0``, ``99.6``,
    ``7.25``.
    """
    hundredths = round_half_even_hundredths(v * F.lit(100.0)).cast("long")
    whole = F.floor(hundredths / 100).cast("long")
    frac = F.pmod(hundredths, F.lit(100))
    frac_text = (
        F.when(frac == 0, F.lit("0"))
        .when(F.pmod(frac, F.lit(10)) == 0, (frac / 10).cast("long").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    return F.concat(whole.cast("string"), F.lit("."), frac_text)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one plain time to another, whatever the session's time zone."""
    gap = end - start
    units = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(unit), gap).cast("double") * seconds for unit, seconds in units.items()), F.lit(0.0))
