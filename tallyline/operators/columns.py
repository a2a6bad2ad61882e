"""Helpers to avoid re-evaluating expensive column expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that downstream filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expressions, so filtering
    on three decoded fields would decode each record four times. Filters on a generator's output
    are not pushed down, while filters on the other columns still reach the scan.

    The rows are unchanged, but ``columns`` move to the end of the schema.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns))))
