"""Stored tables whose column names drifted are refused. The table is made up for the test."""

import pytest

from tablewright.sources.tables import MissingColumns, read_table


@pytest.mark.parametrize("column, fine", [("donovon_code", True), ("Donovon_Code", True), (" donovon_code", False), ("code", False)])
def test_renamed_and_padded_columns_are_no_nulls(spark, scratch_dir, column, fine):
    spark.createDataFrame([("P1", "One", 1)], f"`{column}` string, new_bda_brand_names string, extra int").write.parquet(f"{scratch_dir}/brand_map.parquet")
    if fine:
        assert [tuple(r) for r in read_table(spark, scratch_dir, "brand_map").collect()] == [("P1", "One")]
    else:
        with pytest.raises(MissingColumns, match="donovon_code"):
            read_table(spark, scratch_dir, "brand_map")
