"""Tests that source columns are cast to the schema's types only when the cast is lossless."""

from decimal import Decimal

import pytest

from planremit.sources.schemas import TableSchema
from tests.support import collect_sorted

AMOUNTS = TableSchema("deductions", {"amount": "decimal(11,2)"})


@pytest.mark.parametrize("kind", ["decimal(12,3)", "double", "float", "string"])
def test_excess_decimal_places_raise_instead_of_rounding(spark, kind):
    def conform_values(values: str):
        df = spark.sql(f"SELECT CAST(col1 AS {kind}) AS AMOUNT FROM VALUES {values}")
        return collect_sorted(AMOUNTS.conform(df))

    assert conform_values("(NULL), (-7), (0.120)") == [
        (None,),
        (-7,),
        (Decimal("0.12"),),
    ]
    with pytest.raises(Exception, match="deductions.amount .* more than 2 decimals"):
        conform_values("(0.125), (0.125)")
