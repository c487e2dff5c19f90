"""The zone lookup: id, borough, zone name and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names of the published zone CSV and the columns they map to.
_CSV_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)


def read_zones(spark: SparkSession, path: str, *, infer: bool = False) -> DataFrame:
    """Read the zone lookup as ``location_id, borough, zone, service_zone``.

    Parquet is read as stored. A headed CSV is read with a declared schema,
    or with schema inference when ``infer`` is set; zone text keeps its inner
    and outer spaces.
    """
    if path.endswith(".csv"):
        reader = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
        reader = reader.option("ignoreTrailingWhiteSpace", "false")
        if infer:
            df = reader.option("inferSchema", "true").csv(path)
        else:
            df = reader.schema(_CSV_SCHEMA).csv(path)
        return df.select(
            F.col("LocationID").cast("int").alias("location_id"),
            F.col("Borough").alias("borough"),
            F.col("Zone").alias("zone"),
            F.col("service_zone"),
        )
    return spark.read.parquet(path)
