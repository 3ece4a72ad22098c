from shelfcast.plans.features import model_matrix
from tests.support import assert_rows, day, get_executed_plan, write_tables


def test_split_boundaries_are_computed_without_reading_features(spark, tmp_path):
    rows = [(1, 1, day(n), n if n < 66 else None, 1.0, 0, 0, "mugs") for n in range(67)]
    counts = (
        model_matrix(spark, write_tables(tmp_path, store_days=rows))
        .groupBy("split")
        .count()
    )
    assert_rows(counts, [("train", 7), ("validation", 1), ("test", 2)])
    assert "ReadSchema: struct<sale_date:date>" in get_executed_plan(counts)
