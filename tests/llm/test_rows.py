from pyspark.sql import functions as F

from shelfcast.llm import rows
from tests.support import assert_rows


def test_slice_array_clamps_to_array_bounds(table):
    cases = [(start, length) for start in range(6) for length in range(6)]
    sliced = rows.slice_array(F.lit(list("abcd")), F.col("first"), F.col("length"))
    result = table(cases, "first long, length long").select(
        "*", F.array_join(sliced, "")
    )
    assert_rows(
        result, [(start, length, "abcd"[start:][:length]) for start, length in cases]
    )


def test_repartition_scales_with_data_size_and_colocates_keys(spark):
    df = spark.range(1000).selectExpr("id % 100 AS key")
    n_partitions = rows.estimate_partition_count(df) + 5
    repartitioned = rows.repartition_and_sort(
        df, "key", n_bytes=n_partitions * rows.BYTES_PER_TASK
    )
    assert repartitioned.rdd.getNumPartitions() == n_partitions
    assert repartitioned.select("key", F.spark_partition_id()).distinct().count() == 100
