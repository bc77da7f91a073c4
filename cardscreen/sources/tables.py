"""Reading the warehouse inputs from a folder of Parquet tables.

Each input is a Parquet table named after it (``<folder>/<name>.parquet``).
Columns are selected by name and cast to the declared schema, so a reader
never depends on physical column order and Catalyst can prune every column a
job does not use straight at the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen import schemas

DECLARED: dict[str, T.StructType] = {
    **schemas.MASTER_SCHEMAS,
    "blacklist_snapshots": schemas.BLACKLIST_SNAPSHOT,
    "terminal_snapshots": schemas.TERMINAL_SNAPSHOT,
    "txn_files": schemas.TXN_LINE,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder, conformed to its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = DECLARED.get(name)
    return conform(df, schema) if schema is not None else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame stored as fewer splits than the cluster has cores.

    A single large row group is one task; per-row parsing after it would run
    on one core. Such a frame is redistributed by a hash of all its columns
    (apply filters first, so only the rows kept move). Frames already split
    finer are returned unchanged, so large inputs never pay for a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.xxhash64(*df.columns))
    return df


class Inputs:
    """The six inputs of the screening job in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def clients(self) -> DataFrame:
        return self.table("bank_clients")

    @property
    def accounts(self) -> DataFrame:
        return self.table("bank_accounts")

    @property
    def cards(self) -> DataFrame:
        return self.table("bank_cards")

    @property
    def blacklist_snapshots(self) -> DataFrame:
        return self.table("blacklist_snapshots")

    @property
    def terminal_snapshots(self) -> DataFrame:
        return self.table("terminal_snapshots")

    @property
    def txn_lines(self) -> DataFrame:
        return self.table("txn_files")

    def lines_of(self, files: list[str]) -> DataFrame:
        """The delivered lines of the files with these names.

        Only the stored files that hold some of them are read, so Spark deals just these
        lines to its tasks; of the whole table's splits, few would have any.
        """
        lines = self.txn_lines.where(F.col("file_name").isin(files))
        try:
            places = lines.select("_metadata.file_path")
        except AnalysisException:  # These lines don't come straight from stored files.
            return lines
        return lines.where(F.col("_metadata.file_path").isin([r[0] for r in places.distinct().collect()]))
