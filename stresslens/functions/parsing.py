"""Column expressions that read numbers out of text under three policies.

* strict: the job fails on a bad value (ANSI ``cast``);
* default: a bad value becomes a fixed default chosen by the caller;
* missing: a bad value becomes NULL.

All checks are JVM-side regular expressions and casts, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a plain decimal number: optional sign, ASCII digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Text of a plain integer: optional minus sign and ASCII digits.
PLAIN_INTEGER = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim leading and trailing space characters only (tabs are kept)."""
    return F.trim(_col(c))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the space-trimmed text is a plain decimal number; NULL text gives false."""
    return F.coalesce(trim_spaces(c).rlike(PLAIN_DECIMAL), F.lit(False))


def is_plain_integer(c: Column | str) -> Column:
    """True when the space-trimmed text is an optional minus sign and digits."""
    return F.coalesce(trim_spaces(c).rlike(PLAIN_INTEGER), F.lit(False))


def is_missing_text(c: Column | str) -> Column:
    """NULL, empty after trimming spaces, or 'NaN' in any case."""
    t = trim_spaces(c)
    return _col(c).isNull() | (t == F.lit("")) | (F.lower(t) == F.lit("nan"))


def parse_decimal(c: Column | str) -> Column:
    """The number in a plain decimal text as a double, else NULL."""
    return F.when(is_plain_decimal(c), trim_spaces(c).try_cast("double"))


def parse_strict(c: Column | str, data_type: str) -> Column:
    """Cast that fails the job on bad input, whatever the session's ANSI setting."""
    t = trim_spaces(c)
    return F.when(t.try_cast(data_type).isNull() & _col(c).isNotNull(),
                  F.raise_error(F.concat(F.lit("cannot parse as " + data_type + ": "), t))
                  ).otherwise(t.try_cast(data_type))


# Text of a plain decimal number whose value is whole (any fraction is all zeros).
PLAIN_WHOLE = r"^[+-]?[0-9]+(\.0+)?\z"


def valid_whole(c: Column | str, lo: int | Column, hi: int | Column) -> Column:
    """The answer as a double when it is a plain decimal equal to a whole number in [lo, hi]."""
    t = trim_spaces(c)
    v = t.try_cast("double")
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(t.rlike(PLAIN_WHOLE) & (v >= lo_c) & (v <= hi_c), v)


def cell_reason(c: Column | str, lo: int | Column, hi: int | Column) -> Column:
    """Why an answer cell is not valid, or NULL when it is.

    The first that applies: 'missing', 'non_numeric', 'not_whole', 'out_of_range'.
    """
    v = parse_decimal(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (
        F.when(is_missing_text(c), F.lit("missing"))
        .when(v.isNull(), F.lit("non_numeric"))
        .when(~trim_spaces(c).rlike(PLAIN_WHOLE), F.lit("not_whole"))
        .when((v < lo_c) | (v > hi_c), F.lit("out_of_range"))
    )
