"""Column expressions used by the operators.

Everything here is built from ``pyspark.sql.functions`` so it runs inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorifics that keep their own title bucket; every other title is "Other".
KEPT_TITLES = ("Mr", "Miss", "Mrs", "Master")
OTHER_TITLE = "Other"
# Deck given to passengers without a cabin.
UNKNOWN_DECK = "U"
# A title is the first run of ASCII letters right after a space and right
# before a dot.
TITLE_PATTERN = r" ([A-Za-z]+)\."


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_known(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(is_known(c), c)


def is_missing_text(c: str | Column) -> Column:
    """Null or the empty string; white space alone is a value."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def raw_title(name: str | Column) -> Column:
    """The honorific in a name, or null when there is none."""
    return F.nullif(F.regexp_extract(col(name), TITLE_PATTERN, 1), F.lit(""))


def title_bucket(raw: str | Column) -> Column:
    """Keep Mr, Miss, Mrs and Master (case-sensitively); all else is Other."""
    raw = col(raw)
    return F.when(raw.isin(*KEPT_TITLES), raw).otherwise(F.lit(OTHER_TITLE))


def family_size(sibsp: str | Column, parch: str | Column) -> Column:
    """Siblings/spouses plus parents/children plus the passenger; null if either is."""
    return col(sibsp) + col(parch) + F.lit(1)


def is_alone(size: str | Column) -> Column:
    """1 for a family of one, otherwise 0 (also when the size is unknown)."""
    return F.when(col(size) == 1, F.lit(1)).otherwise(F.lit(0))


def deck(cabin: str | Column) -> Column:
    """First character of the cabin as written, or U when there is no cabin."""
    cabin = col(cabin)
    return F.when(is_missing_text(cabin), F.lit(UNKNOWN_DECK)).otherwise(F.substring(cabin, 1, 1))


def sigmoid(logit: str | Column) -> Column:
    """Probability from a logit; +-1000 give 1 and 0 without raising."""
    z = col(logit)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def label_from_logit(logit: str | Column) -> Column:
    """1 when the logit is above 0 (probability above one half), else 0."""
    z = col(logit)
    return F.when(is_known(z), (z > 0).cast("int"))


def log_loss_from_logit(logit: str | Column, label: str | Column) -> Column:
    """Binary cross-entropy from a logit, stable for large magnitudes."""
    z = col(logit)
    y = col(label).cast("double")
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def plain_number_text(c: str | Column) -> Column:
    """Text of a number, integral values without decimals (3.0 gives '3')."""
    c = col(c)
    return F.when(
        is_known(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(1e18)),
        c.cast("bigint").cast("string"),
    ).otherwise(c.cast("string"))
