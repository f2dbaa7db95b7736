"""Category codes and segment labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender code: missing is 0, exactly "male" is 1, exactly "female" is 2.
GENDER_CODES: Mapping[str, int] = {"male": 1, "female": 2}

# City 1 is modelled apart from every other city; NULL cities join the rest.
CITY_SEGMENT = "city"
MAIN_SEGMENT = "member"
SEGMENTS = (CITY_SEGMENT, MAIN_SEGMENT)


def encode_category(c: str | Column, mapping: Mapping[str, int] = GENDER_CODES, missing: int = 0) -> Column:
    """Map exact string values to integer codes; NULL maps to ``missing``.

    Matching is exact (case and white space count); unmapped values are NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col.isNull(), F.lit(missing))
    for value, code in mapping.items():
        expr = expr.when(col == F.lit(value), F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


def segment_of(city: str | Column = "city", city_value: int = 1) -> Column:
    """``'city'`` for the singled-out city, ``'member'`` for all others and NULL."""
    col = F.col(city) if isinstance(city, str) else city
    return F.when(col.eqNullSafe(F.lit(city_value)), F.lit(CITY_SEGMENT)).otherwise(F.lit(MAIN_SEGMENT))
