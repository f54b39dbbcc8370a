"""Stored tables that change as a whole or not at all.

A table is a folder with its files under ``version=<n>`` and, for each change, a small list under ``_versions``
of the folders that make up the table from then on.  A change writes its files first and its list last, so
a write that fails or is cut off leaves the table as it was, and a job may read the table that it rewrites.
Files that are no longer listed are emptied afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..config import file_system

LISTS = "_versions"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value) -> str:
    """Folder name of a date, number or plain word, or of NULL."""
    text = value.isoformat() if isinstance(value, dt.date) else NO_VALUE if value is None else str(value)
    return f"{column}={text}"


def _path(spark: SparkSession, *parts: str):
    return spark._jvm.org.apache.hadoop.fs.Path("/".join(parts))


def listed(spark: SparkSession, path: str) -> tuple[int, list[str]] | None:
    """Number of the latest version and the folders it consists of; None if the table was never written."""
    files, lists = file_system(spark, path), _path(spark, path, LISTS)
    if not files.exists(lists):
        return None
    numbers = [int(f.getPath().getName()) for f in files.listStatus(lists) if f.getPath().getName().isdigit()]
    if not numbers:
        return None
    stream = files.open(_path(spark, path, LISTS, str(max(numbers))))
    try:
        return max(numbers), spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, number: int, folders: list[str]) -> None:
    """Make ``folders`` the table's content, unless another writer has published this number before."""
    files, draft, final = file_system(spark, path), _path(spark, path, LISTS, f"_draft-{number}"), _path(
        spark, path, LISTS, str(number))
    stream = files.create(draft, True)
    stream.write(bytearray("\n".join(folders).encode()))
    stream.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"{path} was changed by another job at the same time")


def _written(spark: SparkSession, path: str, version: str, depth: int) -> list[str]:
    if not depth:
        return [version]
    found = file_system(spark, path).globStatus(_path(spark, path, version, *["*=*"] * depth))
    return ["/".join(str(f.getPath()).rstrip("/").split("/")[-depth - 1:]) for f in found or []]


def _empty(spark: SparkSession, path: str, gone: set[str], kept: Iterable[str], schema: StructType,
           columns: list[str]) -> None:
    """Overwrite folders that left the table with nothing, whole versions at once where no folder is in use."""
    used = {folder.split("/")[0] for folder in kept}
    whole = {folder.split("/")[0] for folder in gone} - used
    none = spark.createDataFrame([], schema)
    for version in whole:
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*columns).parquet(f"{path}/{version}")
    single = [folder for folder in gone if folder.split("/")[0] not in whole]
    with ThreadPoolExecutor(8) as together:
        list(together.map(lambda folder: none.drop(*columns).write.mode("overwrite").parquet(f"{path}/{folder}"), single))


def change(df: DataFrame, path: str, columns: list[str], replaced: Iterable | None = ()) -> None:
    """Add ``df`` to the table in one step, in place of what it replaces.

    ``columns`` name the partition folders.  ``replaced`` lists values of the first of them whose rows go;
    None means all rows.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    number, before = listed(spark, path) or (0, [])
    version = f"version={number + 1}"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*columns)
     .parquet(f"{path}/{version}"))
    if replaced is None:
        kept = []
    else:
        names = {partition_folder(columns[0], value) for value in replaced} if columns else set()
        kept = [folder for folder in before if not names & set(folder.split("/")[1:2])]
    now = kept + _written(spark, path, version, len(columns))
    _publish(spark, path, number + 1, now)
    _empty(spark, path, set(before) - set(now), now, df.schema, columns)


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table's rows, with filters on partition columns reading only their folders; None if never written."""
    path = path.rstrip("/")
    found = listed(spark, path)
    if found is None:
        return None
    if not found[1]:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{folder}" for folder in found[1]]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)
