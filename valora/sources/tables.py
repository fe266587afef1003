"""Fixed schemas of the input tables and a reader that enforces them.

Every table is a Parquet folder ``<base>/<name>.parquet``.  Reading with an
explicit schema keeps scans free of inference and lets Catalyst prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATE = T.DecimalType(20, 12)

QUOTE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("px_last", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CONTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("contract_no", T.LongType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("sex", T.StringType()),
    T.StructField("vesting_age", T.DecimalType(9, 4)),
    T.StructField("guarantee", T.DecimalType(20, 6)),
    T.StructField("pay_period", T.IntegerType()),
    T.StructField("table_code", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SHEET_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CURVE_HEADERS = T.StructType([
    T.StructField("projection_id", T.LongType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("swap_id", T.StringType()),
    T.StructField("alpha", RATE),
    T.StructField("request_parameters", T.StringType()),
    T.StructField("last_updated", T.DateType()),
    T.StructField("verified_by", T.StringType()),
])

CURVE_POINTS = T.StructType([
    T.StructField("projection_id", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("maturity", T.DoubleType()),
    T.StructField("spot_value", RATE),
    T.StructField("price", RATE),
])

CURVE_SETTINGS = T.StructType([
    T.StructField("swap_id", T.StringType()),
    T.StructField("published_id", T.StringType()),
    T.StructField("coupon_freq", T.IntegerType()),
    T.StructField("llp", T.IntegerType()),
    T.StructField("convergence", T.IntegerType()),
    T.StructField("ufr_pct", T.DoubleType()),
    T.StructField("cra_bps", T.DoubleType()),
    T.StructField("tenors", T.ArrayType(T.IntegerType())),
])

MORTALITY_BASES = T.StructType([
    T.StructField("table_code", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
])

SCHEMAS = {
    "quote_lines": QUOTE_LINES,
    "contract_lines": CONTRACT_LINES,
    "sheet_lines": SHEET_LINES,
    "curve_headers": CURVE_HEADERS,
    "curve_points": CURVE_POINTS,
    "curve_settings": CURVE_SETTINGS,
    "mortality_bases": MORTALITY_BASES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Inputs:
    """Lazy access to the tables of one input folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def stored(self, name: str) -> DataFrame:
        """A table that earlier runs left in the folder; empty and typed if there is none."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(self.base_dir, name))
        if path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return getattr(self, name)
        return self.spark.createDataFrame([], SCHEMAS[name])
