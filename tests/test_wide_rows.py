"""Test that image reads and writes avoid sorting rows of pixel data, which would buffer a whole partition in memory."""

from netkiln.runtime import create_small_df
from netkiln.sources.examples import read_examples, write_examples
from netkiln.sources.tables import TABLES, load_table, table_path


def test_write_examples_partitions_by_split_without_sorting(spark, tmp_path):
    columns = (
        "id",
        "array(double(id)) AS features",
        "0 AS label",
        "if(id % 3 = 0, 'test', 'train') AS split",
    )
    write_examples(spark.range(30).selectExpr(*columns), str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert [
        read_examples(spark, str(tmp_path), split).count()
        for split in ("train", "test")
    ] == [20, 10]


def test_deduplication_sorts_only_images_with_duplicate_ids(spark, tmp_path, capsys):
    rows = [(image_id, [7], 0, "train") for image_id in (1, 2, 2, 2, 3, None, None)]
    create_small_df(spark, rows, TABLES["digit_images"].schema).write.parquet(
        table_path(tmp_path, "digit_images")
    )
    images_df = load_table(spark, str(tmp_path), "digit_images")
    images_df.explain()
    unsorted_plan, _, sort_input_plan = capsys.readouterr().out.partition("Sort")
    assert "LeftAnti" in unsorted_plan and "LeftSemi" in sort_input_plan
    assert sorted(map(tuple, images_df.collect()), key=str) == [
        (key, [7], 0, "train") for key in (1, 2, 3, None)
    ]
