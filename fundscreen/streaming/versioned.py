"""A folder-based table with numbered versions, for merges that must survive restarts.

Version ``n`` lives in ``<root>/v=<n>``. A version becomes visible once a row
for it is appended to ``<root>/_commits``; readers take the greatest committed
version. Writing a version again replaces it, so a merge that is re-run after
a stop, from the same base version and the same input, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = T.StructType([T.StructField("version", T.LongType(), False)])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={int(version)}"

    def current_version(self) -> int | None:
        commits = f"{self.root}/_commits"
        if not self._exists(commits):
            return None
        row = self.spark.read.schema(_COMMITS).parquet(commits).agg(F.max("version").alias("v")).first()
        return None if row["v"] is None else int(row["v"])

    def next_version(self) -> int:
        current = self.current_version()
        return 1 if current is None else current + 1

    def read_version(self, version: int) -> DataFrame | None:
        path = self.version_path(version)
        return self.spark.read.parquet(path) if self._exists(path) else None

    def read_current(self) -> DataFrame | None:
        version = self.current_version()
        return None if version is None else self.read_version(version)

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` and make it visible."""
        df.write.mode("overwrite").parquet(self.version_path(version))
        marker = self.spark.createDataFrame([(int(version),)], _COMMITS)
        marker.write.mode("append").parquet(f"{self.root}/_commits")
