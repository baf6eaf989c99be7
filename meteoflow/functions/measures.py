"""Reading measure text as numbers.

Station files deliver every measure as text. A value is read as a double when,
after surrounding white space is stripped, it is a signed decimal number
(optionally with an exponent and a trailing ``d``/``f`` type letter), ``NaN`` or
an optionally signed ``inf``/``infinity`` in any letter case. Any other text
(``n/a``, ``--``, a decimal comma such as ``12,5``) reads as NULL. Placeholder
numbers such as ``-999.0`` are ordinary numbers here; range checks belong to the
quality jobs, not to typing.

Everything is a built-in Spark expression, so typing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three measures every monthly statistic is built from.
MEASURES = ("temp", "humidity", "windspeed")

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional Java-style type letter.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"

# Special literals, compared in lower case after trimming.
NAN_WORDS = ("nan", "+nan", "-nan")
POSITIVE_INFINITY_WORDS = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY_WORDS = ("-inf", "-infinity")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_measure_strict(c: Column | str) -> Column:
    """Typed double value of one measure's text, checked by pattern.

    The reference form of :func:`read_measure`: every value goes through the
    number pattern. Slower, kept for tests and for readers who want the rule
    spelled out.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = strip_space(c)
    low = F.lower(t)
    return (
        F.when(low.isin(*NAN_WORDS), F.lit(float("nan")))
        .when(low.isin(*POSITIVE_INFINITY_WORDS), F.lit(float("inf")))
        .when(low.isin(*NEGATIVE_INFINITY_WORDS), F.lit(float("-inf")))
        .when(
            t.rlike(NUMBER_PATTERN),
            F.regexp_replace(t, "[dDfF]$", "").try_cast("double"),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def read_measure(c: Column | str) -> Column:
    """Typed double value of one measure's text; NULL when it is unreadable.

    Spark's own text-to-double cast already trims surrounding white space and
    reads signed decimals with exponent and type letter, ``NaN`` and
    ``inf``/``infinity`` in any case, and gives NULL (``try_cast``) for
    anything else, except that it also reads hexadecimal floating-point text
    (``0x1p3``), which is refused here, and no signed ``NaN``, which is added.
    The cast runs in generated code, several times faster than a pattern check
    on every value.
    """
    c = F.col(c) if isinstance(c, str) else c
    cast = c.try_cast("double")
    return (
        F.when(c.contains("x") | c.contains("X"), F.lit(None).cast("double"))
        .when(cast.isNotNull(), cast)
        .when(F.lower(strip_space(c)).isin(*NAN_WORDS), F.lit(float("nan")))
    )


def is_unreadable(c: Column | str) -> Column:
    """True when the text is present but does not read as a number.

    NULL text is not unreadable (it is missing), and NaN or placeholder numbers
    read fine, so neither counts.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & read_measure(c).isNull()
