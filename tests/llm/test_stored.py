from pyspark.sql import functions as F

from eventsieve.llm.stored import DELETE_SHUFFLES, written


def test_a_written_table_leaves_no_shuffle_files(spark):
    def shuffle_files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(DELETE_SHUFFLES, "false")
    table = written(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    assert not shuffle_files() - before
    assert table.count() == 7 and spark.conf.get(DELETE_SHUFFLES) == setting
