"""Folders of many small CSV files."""

from veritab.sources import csv_files


def test_many_small_files_are_read_in_few_tasks(spark, tmp_path):
    most = csv_files.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    header = ",".join(csv_files.RAW_ORDER_SCHEMA.fieldNames())
    for i in range(most + 20):
        (tmp_path / f"{i}.csv").write_text(f"{header}\n{i},1, Ann ,x,y,1.5,2,2024-01-01\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")  # so that each file would be a task of its own
    try:
        orders = csv_files.read_orders_csv(spark, str(tmp_path))
        assert orders.rdd.getNumPartitions() == most
        assert sorted(r.order_id for r in orders.collect()) == list(range(most + 20))
    finally:
        spark.conf.set(setting, before)
