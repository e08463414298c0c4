"""Text rules: channels, labour-only packages, tiers and case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def norm(x) -> Column:
    """Trimmed, lower-cased text (NULL stays NULL)."""
    return F.lower(F.trim(c(x)))


def is_eq(x, value: str) -> Column:
    """Trimmed, case-insensitive equality; NULL compares false."""
    return F.coalesce(norm(x) == F.lit(value.lower()), F.lit(False))


def lead_channel(source="source", details="source_details") -> Column:
    """Acquisition channel of a lead.

    Exact website labels win; otherwise sources 1-3 are the apps, 4 is other
    and anything else, NULL included, counts as mobile.
    """
    d, s = c(details), c(source)
    return (F.when(d == "Desktop Website", "desktop")
            .when(d == "Mobile Website", "mobile")
            .when(s.isin(1, 2, 3), "app")
            .when(s == 4, "other")
            .otherwise("mobile"))


CHANNELS = ("app", "desktop", "mobile", "other")


def starts_nano(package="package") -> Column:
    """Labour-only ("Nano") package, tested as a case-insensitive prefix; NULL stays NULL."""
    return F.lower(c(package)).startswith("nano")


def contains_nano(package="package") -> Column:
    return F.lower(c(package)).contains("nano")


def not_nano(package="package", keep_null: bool = True, substring: bool = False) -> Column:
    """Population rule excluding labour-only packages.

    The source reports differ on a NULL package: some keep it, others drop it
    because a negated pattern test on NULL is not true. ``keep_null`` picks
    the behaviour explicitly.
    """
    test = contains_nano(package) if substring else starts_nano(package)
    if keep_null:
        return c(package).isNull() | ~test
    return F.coalesce(~test, F.lit(False))


def title_case(x, null_as: str | None = None, blank_as_null: bool = True) -> Column:
    """Trimmed text with the first letter upper-case and the rest lower-case.

    ``null_as`` replaces NULL (and blank text, unless ``blank_as_null`` is off).
    """
    t = F.trim(c(x))
    out = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    if null_as is not None:
        missing = (t.isNull() | (t == "")) if blank_as_null else t.isNull()
        out = F.when(missing, F.lit(null_as)).otherwise(out)
    return out


def normal_user(flag="user_flag") -> Column:
    """Normal (not test or internal) user: 'normal' ignoring case, not trimmed."""
    return F.coalesce(F.lower(c(flag)) == "normal", F.lit(False))
