"""Lenient readers for the text values of the raw exports.

Every parser is a pure ``Column -> Column`` function made of built-in Spark expressions, so it runs
inside whole-stage codegen, never raises under ANSI mode, and does not depend on the session time zone.
Unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like timestamp: year, optional month and day; after a full date an optional time
# (hour, minute, second, fraction of up to 6 digits) and an optional UTC offset.
_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})"
    r"(?:[ T](\d{1,2})(?::(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,6}))?)?)?"
    r"(?:([+-])(\d{2}):(\d{2})|(Z))?)?)?)?\s*$"
)

# The usual spelling, which needs no trimming and has no offset.
_PLAIN_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Optional sign, then digits with an optional fraction, or a bare fraction such as ".5".
_FLAG_PATTERN = r"^\s*([+-]?)(?:(\d+)(?:\.\d*)?|\.\d+)\s*$"

# Plain or exponent notation, after decimal commas have become points.
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# Day-first dotted date: exactly dd.MM.yyyy.
_DOTTED_DATE_PATTERN = r"^\d{2}\.\d{2}\.\d{4}$"

# Largest magnitude a DECIMAL(15,2) column can hold is just below this.
MONEY_LIMIT = 1e13


_WHITESPACE = " \t\n\r\f\u000b"


def parse_timestamp(c: Column | str) -> Column:
    """Read ISO-like text as a UTC wall-clock ``timestamp_ntz``.

    Accepted: a four-digit year, optionally ``-`` and a one- or two-digit month, optionally ``-`` and a
    one- or two-digit day; after a full date optionally a space or ``T``, an hour, and optionally
    minute, second, a fraction of up to 6 digits and an offset such as ``+03:00``. Missing parts take
    their first value (``2024`` is 2024-01-01 00:00). A value with an offset is converted to UTC; one
    without is already UTC. Day-first text, ``n/a``, impossible dates and NULL give NULL.

    One anchored regular expression decides what is accepted; the offset is read from fixed
    positions at the end and the rest goes through Spark's own cast, so the expression stays small
    enough for whole-stage codegen and never depends on the session time zone. The usual spelling skips
    all but the cast.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.btrim(c, F.lit(_WHITESPACE))
    size = F.length(text)
    suffix = F.substring(text, -6, 6)
    has_offset = suffix.rlike(r"^[+-]\d{2}:\d{2}$")
    body = (
        F.when(has_offset, F.substring(text, F.lit(1), size - 6))
        .when(text.endswith("Z"), F.substring(text, F.lit(1), size - 1))
        .otherwise(text)
    )
    offset_minutes = F.substring(suffix, 5, 2).try_cast("int")
    offset = F.when(
        has_offset,
        (F.substring(suffix, 2, 2).try_cast("int") * 60 + offset_minutes)
        * F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    valid = c.rlike(_TIMESTAMP_PATTERN) & (F.when(has_offset, offset_minutes).otherwise(0) < 60)
    shift = F.make_dt_interval(F.lit(0), F.lit(0), offset, F.lit(0))
    return F.when(c.rlike(_PLAIN_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz")).when(valid, body.try_cast("timestamp_ntz") - shift)


def parse_click_flag(c: Column | str) -> Column:
    """Read a click flag as an int, truncating a fraction toward zero (``1.9`` is 1, ``.5`` is 0).

    Words such as ``yes``/``true``, decimal commas, exponents and values outside the 32-bit range give
    NULL. Values other than 0 and 1 are kept. The two common spellings skip the regular expression.
    """
    c = F.col(c) if isinstance(c, str) else c
    whole = F.regexp_replace(c, _FLAG_PATTERN, "$1" + "0" + "$2")
    slow = F.when(c.rlike(_FLAG_PATTERN), whole.try_cast("int"))
    return F.when(c == "0", F.lit(0)).when(c == "1", F.lit(1)).otherwise(slow)


def parse_budget(c: Column | str) -> Column:
    """Read decimal-comma money text as a double: every ``,`` becomes ``.``, then plain or exponent
    notation is read. Grouped numbers (``1 500,50``, ``1.500,50``) and words give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.translate(c, ",", ".")
    return F.when(text.rlike(_NUMBER_PATTERN), F.trim(text).try_cast("double"))


def budget_violation(amount: Column | str) -> Column:
    """True when an amount cannot be stored as DECIMAL(15,2): not finite or magnitude >= 10^13.
    A NULL amount is no violation."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    bad = F.isnan(amount) | (F.abs(amount) >= F.lit(MONEY_LIMIT))
    return F.coalesce(bad, F.lit(False))


def money_cents(amount: Column | str) -> Column:
    """Round a double to cents as a DECIMAL(15,2): first to 15 significant digits, then to 2 decimals,
    half away from zero, so ``1.15 / 10`` is 0.12 and ``1.005`` is 1.01. Unstorable amounts give NULL."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    rounded = F.format_string("%.14e", amount).try_cast("decimal(15,2)")
    return F.when(~budget_violation(amount), rounded)


def parse_dotted_date(c: Column | str) -> Column:
    """Read ``dd.MM.yyyy`` text as a date; anything else, or an impossible date, gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DOTTED_DATE_PATTERN), F.try_to_date(c, "dd.MM.yyyy"))
