"""Display formats by worked examples."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions.formats import compact_count, currency_br, signed_percent, turnover


@pytest.mark.parametrize("form, kind, cases", [
    (currency_br, "double", [(1234567.891, "R$ 1.234.567,89"), (0.5, "R$ 0,50"), (999.0, "R$ 999,00"),
                             (None, "R$ 0,00")]),
    (signed_percent, "double", [(12.34, "+12,3%"), (-5.0, "-5,0%"), (0.0, "+0,0%"), (None, "0,0%")]),
    (compact_count, "bigint", [(999, "999"), (1500, "1.5K"), (2_340_000, "2.3M"), (None, "0")]),
    (turnover, "double", [(1.234, "1.23x"), (0.0, "0.00x"), (1234.5, "1234.50x")]),
])
def test_format(spark, form, kind, cases):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], f"i int, v {kind}")
    assert [r[0] for r in df.orderBy("i").select(form(F.col("v"))).collect()] == [text for _, text in cases]
