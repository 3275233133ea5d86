"""Named Parquet tables in a directory, and small DataFrames built from Python values."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class ParquetTables(Mapping[str, DataFrame]):
    """Tables stored at ``<base_dir>/<name>.parquet``, each loaded lazily on first access.

    ``paths`` overrides individual locations, with paths that are absolute or relative to
    ``base_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        names: Iterable[str],
        paths: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        table_paths = {
            name: (paths or {}).get(name, f"{name}.parquet") for name in names
        }
        self._paths = {
            name: path if re.match(r"(\w+:)?/", path) else f"{base_dir}/{path}"
            for name, path in table_paths.items()
        }
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self._paths[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.parquet(self._paths[name])
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._paths

    def __iter__(self) -> Iterator[str]:
        return iter(self._paths)

    def __len__(self) -> int:
        return len(self._paths)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def local_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the plan, avoiding a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
