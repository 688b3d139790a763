"""JDBC sinks against an in-process embedded Derby database (no server, no port)."""

from tripwright.sources.jdbc import append_jdbc, read_jdbc_periods, replace_jdbc

URL = "jdbc:derby:memory:tripwright_test;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_then_replace(spark):
    df = spark.createDataFrame([(2024, 1, 1.5), (2024, 2, 2.5), (2024, 2, 3.5)],
                               "source_year int, source_month int, fare double")
    append_jdbc(df, URL, "TRIPS", batchsize=2, num_partitions=2, properties=PROPS)
    append_jdbc(df, URL, "TRIPS", properties=PROPS)
    back = read_jdbc_periods(spark, URL, "TRIPS", [(2024, 1), (2024, 2)], PROPS)
    assert back.count() == 6 and back.rdd.getNumPartitions() == 2
    replace_jdbc(df.limit(1), URL, "TRIPS", PROPS)
    assert read_jdbc_periods(spark, URL, "TRIPS", [(2024, 1), (2024, 2)], PROPS).count() == 1
