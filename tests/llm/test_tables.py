import time

from pyspark.sql import functions as F

from prosopo.llm.tables import stored


def test_a_stored_table_leaves_no_shuffle_behind(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := f.rsplit("/", 1)[-1]).startswith("shuffle_")}

    before = shuffles()
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    until = time.monotonic() + 20  # Spark removes the files in the background
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert {(r.k, r["count"]) for r in table.collect()} == {(k, 100) for k in range(10)}
