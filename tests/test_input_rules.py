"""What jobs make of padded numbers."""

from pyspark.sql import functions as F

from tablewright.operators.schema import parse_int


def test_integers_take_no_spaces(spark):
    cells = spark.createDataFrame([("2024",), (" 2024 ",), ("-7",), ("1.0",)], "cell string")
    assert [r[0] for r in cells.select(parse_int(F.col("cell"))).collect()] == [2024, None, -7, None]
