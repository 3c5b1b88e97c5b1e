"""The line store: order lines appended in loads, each load visible only once committed.

Layout under ``root``:

* ``lines/`` — parquet, partitioned by ``day`` (or ``month``) and then ``load_id``;
* ``loads/`` — the commit record: one row per source unit (an export file or a
  late batch) and ``load_id``, partitioned by ``load_id``.

A load first writes its lines (partition overwrite of its own ``load_id``, so
a rerun with the same id replaces a partial attempt), then its record.
Readers keep only lines of committed loads, so a stop between the two steps
leaves nothing visible and a restart simply loads the same units again. Units
already in the record are never loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.sources.files import balanced_for_write


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


class LineStore:
    def __init__(self, spark: SparkSession, root: str, line_schema: T.StructType, unit_schema: T.StructType,
                 grain: str = "day"):
        if grain not in ("day", "month"):
            raise ValueError("grain must be 'day' or 'month'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.line_schema = line_schema
        self.unit_schema = unit_schema
        self.grain = grain

    @property
    def lines_path(self) -> str:
        return f"{self.root}/lines"

    @property
    def loads_path(self) -> str:
        return f"{self.root}/loads"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def loads(self) -> DataFrame:
        """The commit record: ``unit columns..., load_id``."""
        schema = T.StructType(list(self.unit_schema.fields) + [T.StructField("load_id", T.StringType())])
        return self._read(self.loads_path, schema)

    def committed_lines(self) -> DataFrame:
        """Lines of committed loads, with the partition column (``day`` or ``month``) and ``load_id``."""
        schema = T.StructType(
            list(self.line_schema.fields)
            + [T.StructField(self.grain, T.DateType()), T.StructField("load_id", T.StringType())]
        )
        lines = self._read(self.lines_path, schema)
        # One id per load; adaptive execution broadcasts it while it is small.
        committed = self.loads().select("load_id").distinct()
        return lines.join(committed, "load_id", "left_semi")

    def write_lines(self, lines: DataFrame, load_id: str, day_col: str) -> None:
        """Write one load's lines, replacing any partial earlier attempt of the same load."""
        out = lines.withColumn(self.grain, self.partition_value(F.col(day_col))).withColumn("load_id", F.lit(load_id))
        (
            balanced_for_write(out, self.grain)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.grain, "load_id")
            .parquet(self.lines_path)
        )

    def partition_value(self, day: F.Column) -> F.Column:
        """The partition a line with this order day or timestamp belongs to."""
        d = F.to_date(day)
        return d if self.grain == "day" else F.trunc(d, "month")

    def commit(self, units: DataFrame, load_id: str) -> None:
        """Record the units of a load; from now on its lines are visible."""
        (
            units.withColumn("load_id", F.lit(load_id))
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.loads_path)
        )
