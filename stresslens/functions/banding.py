"""Column expressions that label, round and combine scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stresslens.recipes import Scale, TagRule

_OPS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "=": lambda a, b: a == b,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c: Column | str, scale: Scale) -> Column:
    """Label of the first step of ``scale`` that the value passes; NULL stays NULL."""
    v = _col(c)
    cmp = _OPS[scale.op]
    expr = None
    for edge, label in scale.steps:
        cond = cmp(v, F.lit(edge))
        if scale.lower is not None:
            cond = cond & (v >= F.lit(scale.lower))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if scale.last_equal is not None:
        edge, label = scale.last_equal
        expr = expr.when(v == F.lit(edge), F.lit(label))
    if scale.otherwise is not None:
        expr = expr.when(v.isNotNull(), F.lit(scale.otherwise))
    return expr


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero on the decimal value, not on the binary double.

    Going through DECIMAL(38, 12) first makes 1.005 round to 1.01, as people expect,
    and gives the same answer on every engine that rounds decimals half up.
    """
    return F.round(_col(c).cast("decimal(38,12)"), places).cast("double")


def ceil_double(c: Column | str) -> Column:
    """Ceiling that stays a double (8.3 gives 9.0)."""
    return F.ceil(_col(c)).cast("double")


def safe_ratio(a: Column | str, b: Column | str, on_zero: float = 0.0, places: int = 9) -> Column:
    """a / b, ``on_zero`` when b is 0; rounded to ``places`` so that 0.6 / 0.4 is 1.5."""
    num, den = _col(a), _col(b)
    return F.when(den == F.lit(0), F.lit(on_zero)).otherwise(F.round(num / den, places))


def segment_tag(rules: Iterable[TagRule], sep: str = "_") -> Column:
    """Join one of two words per rule, each chosen by a threshold test with a NULL default."""
    parts = []
    for r in rules:
        v = F.coalesce(F.col(r.column), F.lit(r.default))
        parts.append(F.when(_OPS[r.op](v, F.lit(r.threshold)), F.lit(r.if_true)).otherwise(F.lit(r.if_false)))
    return F.concat_ws(sep, *parts)


def format_fields(cols: Iterable[Column | str], places: int = 2, width: int = 0, sep: str = " ") -> Column:
    """Text of numbers with fixed decimals, each left-justified to ``width``, joined by ``sep``."""
    fmt = f"%-{width}s" if width else "%s"
    parts = []
    for c in cols:
        x = _col(c)
        parts.append(F.format_string(fmt, F.format_string(f"%.{places}f", x.cast("double"))))
    return F.concat_ws(sep, *parts)
