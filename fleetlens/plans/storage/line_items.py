"""Example of a user-defined job class that writes a partitioned copy of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, year

from fleetlens.entrypoints import Job, Option
from fleetlens.sources.files import read_table
from fleetlens.sources.output import Output
from fleetlens.sources.schemas import LINE_ITEMS_SCHEMA


class CopyLineItems(Job):
    """Copy line items, partitioned by ship year, and summarize each written partition."""

    input_path = Option("Parquet file or folder of line items")
    output_path = Option(
        "folder in which the copy, line_items, replaces an earlier one"
    )

    def run(self, spark: SparkSession) -> DataFrame:
        items = read_table(spark, self.input_path, schema=LINE_ITEMS_SCHEMA)
        items_with_year = items.withColumn("ship_year", year("l_shipdate"))
        output = Output(spark, self.output_path)
        stored = output.publish(
            "line_items", items_with_year, partition_by=["ship_year"]
        )
        return stored.groupBy("ship_year").agg(
            count("*").alias("line_count"),
            count_distinct("l_orderkey").alias("order_count"),
            F.min("l_orderkey").alias("min_orderkey"),
            F.max("l_orderkey").alias("max_orderkey"),
        )
