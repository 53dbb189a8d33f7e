"""Files are read back by more than one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripworks.llm.storage import one_by_one


def test_sixteen_files_are_read_by_several_tasks(spark):
    files = spark.createDataFrame([(f"/archive/{i:08d}",) for i in range(16)], "path string").coalesce(1)
    assert one_by_one(files).select(F.spark_partition_id()).distinct().count() > 1
