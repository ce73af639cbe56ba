"""A registry of logical table names over input and output folders.

Jobs name tables, not paths: ``registry.read(spark, "contract_version")``.
Inputs are searched before outputs.  Tables are read with Parquet schema
merging, so files written before a column existed still load (the column is
NULL on their rows).  A registered table whose folder does not exist yet
reads as zero rows with its declared schema; an unknown name is an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (HDFS, object store, local)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


@dataclass
class TableRegistry:
    root: str
    inputs: dict[str, str] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)

    @classmethod
    def for_folder(cls, root: str, names, suffix: str = ".parquet", **kw) -> "TableRegistry":
        """Inputs named after their ``<name><suffix>`` entry under ``root``."""
        return cls(root, {n: f"{n}{suffix}" for n in names}, **kw)

    def path(self, name: str) -> str:
        for folders in (self.inputs, self.outputs):
            if name in folders:
                return f"{self.root.rstrip('/')}/{folders[name].lstrip('/')}"
        raise KeyError(f"table {name!r} is not registered")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        path = self.path(name)
        if not path_exists(spark, path):
            schema = self.schemas.get(name)
            if schema is None:
                raise FileNotFoundError(f"{path} does not exist and {name!r} has no declared schema")
            return spark.createDataFrame([], schema)
        reader = spark.read.option("mergeSchema", "true")
        df = reader.parquet(path)
        schema = self.schemas.get(name)
        if schema is not None:
            from pyspark.sql import functions as F
            present = set(df.columns)
            df = df.select(*[F.col(f.name).cast(f.dataType) if f.name in present
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
                           *[F.col(c) for c in df.columns if c not in schema.names])
        return df
