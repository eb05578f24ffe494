"""User-defined cube functions: NULL handling, the bigint boundary and agreement with native arithmetic."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import plan_text
from quarry.functions.udfs import cube_function, register_scalar, row_cube, vectorized_cube


def test_cube_edges(spark):
    df = spark.createDataFrame([(None,), (2_097_151,), (2_097_152,), (2_000_001,), (-3,)], "x bigint")
    vec = [r[0] for r in df.select(vectorized_cube()(F.col("x"))).collect()]
    row = [r[0] for r in df.select(row_cube()(F.col("x"))).collect()]
    expected = [None, 2_097_151**3, None, 2_000_001**3, -27]
    assert vec == expected
    assert row == expected


def test_registered_function_from_sql_agrees_with_native(spark):
    spark.range(1, 9).createOrReplaceTempView("cube_ids")
    register_scalar(spark, "cubed_test", cube_function(), T.LongType())
    rows = spark.sql("SELECT id, cubed_test(id) AS c, id * id * id AS native FROM cube_ids").collect()
    assert [r.c for r in rows] == [1, 8, 27, 64, 125, 216, 343, 512]
    assert all(r.c == r.native for r in rows)


def test_vectorized_plan_uses_arrow(spark):
    plan = plan_text(spark.range(5).select(vectorized_cube()(F.col("id"))))
    assert "ArrowEvalPython" in plan
