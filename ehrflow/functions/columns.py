"""Built-in column expressions used across operators.

Everything here returns a ``Column`` made of Spark built-ins, so it runs
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instants as exported: date, 'T', time, then one of the exports' three zone suffixes.
# Patterns end in \z, as $ also matches before a final line break.
ISO_INSTANT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00|-05:00)\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Event ids: a domain prefix in upper case followed by digits.
EVENT_ID_REGEX = r"^(DIAG|LAB|DRUG)[0-9]+\z"
DOMAIN_PREFIXES = ("DIAG", "LAB", "DRUG")

TWO_POW_32 = 4294967296.0


def parse_iso_instant(col: Column | str) -> Column:
    """Parse an ISO 8601 instant with a zone suffix; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_INSTANT_REGEX), F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def clean_decimal(col: Column | str) -> Column:
    """Drop thousands separators and blanks, then read a finite decimal or null."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(F.regexp_replace(c, ",", ""))
    value = F.when(text.rlike(DECIMAL_REGEX), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def event_domain(col: Column | str) -> Column:
    """'DIAG', 'LAB' or 'DRUG' when the id starts with that exact text, else null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for prefix in DOMAIN_PREFIXES:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    return expr


def unit_uniform(*parts: Column | str) -> Column:
    """A repeatable draw in [0, 1): the first 8 hex digits of md5(parts joined by ':')."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def round6(col: Column | str) -> Column:
    """Round half up to six decimals as floor(v * 1e6 + 0.5) / 1e6."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * F.lit(1e6) + F.lit(0.5)) / F.lit(1e6)


def sparse_pair_text(idx: Column | str, value: Column | str) -> Column:
    """'idx:value' with the value rounded by ``round6`` and printed with six decimals."""
    i = F.col(idx) if isinstance(idx, str) else idx
    # A decimal prints the same digits as a format string in half the time.
    return F.concat(i.cast("string"), F.lit(":"), round6(value).cast("decimal(18,6)").cast("string"))


def stable_sigmoid(z: Column) -> Column:
    """Logistic function that never overflows for large negative margins."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.exp(z) / (F.lit(1.0) + F.exp(z)))


def first_argmax(arr: Column) -> Column:
    """0-based position of the largest element; the first one on ties."""
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")


def jaccard(intersection: Column, size_a: Column, size_b: Column) -> Column:
    """|A n B| / |A u B| from the sizes, 0 when either set is empty."""
    union = size_a + size_b - intersection
    return F.when((size_a == 0) | (size_b == 0), F.lit(0.0)).otherwise(intersection.cast("double") / union)
