"""Wide-to-long reshaping.

Unpivoting is a generator inside the same code-generated stage as the scan, so it
multiplies rows in memory without a shuffle.  Prefer aggregating wide first and
unpivoting the one-row result whenever the output is per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def stack_measures(one_row: DataFrame, per_column: Mapping[str, Mapping[str, Column | str]],
                   name: str = "column_name") -> DataFrame:
    """Turn a one-row wide aggregate into one row per entry of ``per_column``.

    ``per_column`` maps an output row name to {output field: expression over the wide row}.
    """
    entries = []
    for key, fields in per_column.items():
        parts = [F.lit(key).alias(name)]
        for fname, expr in fields.items():
            e = F.col(expr) if isinstance(expr, str) else expr
            parts.append(e.alias(fname))
        entries.append(F.struct(*parts))
    return one_row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
