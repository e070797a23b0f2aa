"""Country matching: case and trailing spaces ignored, nothing else."""

from pyspark.sql import functions as F

from linesman.functions.text import same_name


def test_folding_equals_rtrim_lcase_collation(spark):
    # Made-up spellings of country names.
    values = ["France", "france ", "FRANCE", " France", "Frankreich", None, "Germany  ",
              "germany", "Deutschland", "françe"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    for name in ("France", "Germany"):
        rows = df.select(same_name("c", name).alias("a"),
                         same_name("c", name, "UTF8_LCASE_RTRIM").alias("b")).collect()
        assert [r["a"] for r in rows] == [r["b"] for r in rows]
    got = [r[0] for r in df.select(same_name(F.col("c"), "France")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False]
