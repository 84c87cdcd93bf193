"""Values at the edge of what the sums, numerals and stream sources must keep exact."""

from decimal import Decimal

from pyspark.sql import functions as F

from veritab.functions.text import canonical_number_text, whole_value
from veritab.plans.sales import categories_above_average
from veritab.sources.tables import SCHEMAS
from veritab.streaming.common import table_stream


def test_a_cent_above_the_mean_counts(spark):
    rows = [("a", Decimal("10.00")), ("b", Decimal("10.01"))]
    sales = spark.createDataFrame(rows, "product_category string, revenue decimal(18,2)")
    assert [r.product_category for r in categories_above_average(sales).collect()] == ["b"]


def test_whole_numerals_are_exact_over_64_bits(spark):
    texts = ["9007199254740993.0", "9.21e18", "9223372036854775807", "1e19", "2.5", "4e0", "-3.0", "1e-20", "3.0000000000000000001",
             "0e-99999999999", "00.50e1", "-120e-1", "1e99999999999", ".", "+7.", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_value(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == [
        9007199254740993, 9210000000000000000, 9223372036854775807, None, None, 4, -3, None, None, 0, 5, -12, None, None, 7, None]


def test_equal_whole_numerals_share_a_canonical_text(spark):
    texts = ["9007199254740993.0", "9007199254740993", "-0", "-2.50", "25e-1", "2.5", "x", None, "1e300"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(canonical_number_text(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == ["9007199254740993"] * 2 + ["0", "-2.5", "2.5", "2.5", None, None, "1.0E300"]


def test_stream_reads_files_and_folders(spark, tiny, tmp_path):
    responses = spark.read.schema(SCHEMAS["responses"]).parquet(f"{tiny}/responses.parquet")
    responses.repartition(4).write.parquet(f"{tmp_path}/responses.parquet")
    for k, folder in enumerate((tiny, str(tmp_path))):
        query = (table_stream(spark, folder, "responses").writeStream.format("memory").queryName(f"seen{k}")
                 .option("checkpointLocation", f"{tmp_path}/c{k}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"seen{k}").count() == responses.count() > 0
