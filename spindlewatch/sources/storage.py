"""Read and write named tables and small marker files on any file system that Spark supports."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlewatch.session import run_concurrently, new_run_dir

# Root directory for the named queries' output tables, separate from scratch data. A rerun overwrites them.
OUTPUT_SETTING = "spark.spindlewatch.output.dir"

# These options round-trip strings, including whitespace and quotes. Empty strings are read back as null.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as model settings, as a local relation that needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    ).coalesce(1)


@dataclass(frozen=True)
class Folder:
    """A job's output folder. Each table is a subfolder, and writing an existing table overwrites it."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Folder":
        """Return an unused folder under the session's shared folder."""
        return cls(spark, new_run_dir(spark, name))

    @classmethod
    def for_output(cls, spark: SparkSession, name: str) -> "Folder":
        """Return the folder ``name`` under the session's ``OUTPUT_SETTING``, or an unused one if that is not set."""
        root = spark.conf.get(OUTPUT_SETTING, None)
        return cls(spark, f"{root}/{name}") if root else cls.fresh(spark, name)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path_of(name))
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return them keyed by name."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and return a DataFrame that reads it back."""
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(self.path_of(name))
        return self.read_csv(name, df.schema)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV table, failing on any header or value that does not match ``schema``."""
        reader = self.spark.read.schema(schema).options(
            **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        )
        return reader.csv(self.path_of(name))

    def has_table(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return self.has_file(f"{name}/_SUCCESS")

    def has_file(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def file_names(self, name: str) -> list[str]:
        """List the entry names in the subfolder ``name``, or return an empty list if it does not exist."""
        fs, path = self._locate(name)
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def depth(self) -> int:
        """Return the depth of this folder below the file system root."""
        fs, path = self._locate(".")
        return fs.makeQualified(path).depth()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, as required by a catalog."""
        fs, path = self._locate(".")
        return fs.makeQualified(path).toString().rstrip("/")

    def move(self, name: str, new_name: str) -> None:
        """Rename a staged table to its final name, which must not already exist."""
        (fs, path), (_, target) = self._locate(name), self._locate(new_name)
        if fs.exists(target) or not (
            fs.mkdirs(target.getParent()) and fs.rename(path, target)
        ):
            raise OSError(
                f"Cannot move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def put_file(self, name: str, content: bytes = b"") -> None:
        fs, path = self._locate(name)
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def get_file(self, name: str) -> bytes:
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, name: str):
        """Return the Hadoop FileSystem and Path for ``name``. PySpark has no public file system API."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path_of(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder as Parquet, which is compressed and columnar, unlike a checkpoint."""
    return Folder.fresh(df.sparkSession, "columns").write("rows", df)
