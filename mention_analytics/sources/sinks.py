"""Writers of the layered tables and dated run artifacts.

Tables are Parquet folders, mostly partitioned by a date column, that change in one step (see ``versions``):
a failed rewrite leaves the old rows, reruns are idempotent, and other days are never rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..config import file_system
from . import versions

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIME_FORMATS = {"timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS}


def replace_partitions(df: DataFrame, path: str, columns: list[str], values: Iterable | None = None) -> None:
    """Make the partitions of ``values`` (of the first column) hold exactly ``df``; others are untouched.

    Without ``values``, those present in ``df`` are replaced.  A value that ``df`` lacks is left empty.
    """
    if values is None:
        values = [r[0] for r in df.select(columns[0]).distinct().collect()]
    versions.change(df, path, columns, values)


def replace_table(df: DataFrame, path: str, columns: Iterable[str] = ()) -> None:
    """Replace the whole table, so partitions that ``df`` lacks are gone afterwards."""
    versions.change(df, path, list(columns), None)


def drop_partitions(spark: SparkSession, schema: StructType, path: str, column: str, values: Iterable) -> None:
    """Remove all rows of some partitions without reading any."""
    versions.change(spark.createDataFrame([], schema), path, [column], values)


def with_defaults(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Shape ``df`` to a table schema: listed columns cast to their types, unlisted
    columns filled with their default (a value or Column) or NULL, in schema order."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
        elif field.name in defaults:
            d = defaults[field.name]
            value = d if hasattr(d, "alias") else F.lit(d)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_table(df: DataFrame, schema: StructType, path: str, defaults: dict | None = None,
                 partition_by: Iterable[str] = ()) -> None:
    """Insert rows given for some columns; the rest take their defaults or NULL."""
    append(with_defaults(df, schema, defaults), path, partition_by)


def append(df: DataFrame, path: str, columns: Iterable[str] = ()) -> None:
    versions.change(df, path, list(columns))


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a layered table with its declared schema, in declared column order
    (partition columns included, wherever they are declared)."""
    stored = versions.read(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names) if stored is None else stored


def read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table, or None if nothing was ever written there; read errors are raised."""
    if not file_system(spark, path).exists(spark._jvm.org.apache.hadoop.fs.Path(path)):
        return None
    return read(spark, path, schema)


def write_json_lines(df: DataFrame, root: str, kind: str, run_date: dt.date) -> str:
    """Dated JSON Lines artifact; a rerun for the date replaces it."""
    path = f"{root.rstrip('/')}/{kind}/run_date={run_date.isoformat()}"
    df.write.mode("overwrite").options(ignoreNullFields="false", **TIME_FORMATS).json(path)
    return path


def write_text(df: DataFrame, root: str, kind: str, run_date: dt.date) -> str:
    path = f"{root.rstrip('/')}/{kind}/run_date={run_date.isoformat()}"
    df.coalesce(1).write.mode("overwrite").text(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**TIME_FORMATS).json(path)


def write_clustered(df: DataFrame, path: str, date_col: str, brand_col: str,
                    files_per_date: int | None = None) -> None:
    """Lay a table out by date folder, brand-contiguous inside each date.

    Range partitioning on (date, brand) keeps each brand's rows together
    and Parquet min/max statistics on ``brand_col`` then let a brand filter
    skip most row groups; a date filter reads one folder.  Posts are ranged by
    id inside a brand as well, so a large brand's day is split over several files.
    The whole table is replaced.
    """
    n = files_per_date or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [date_col, brand_col, *(["post_id"] if "post_id" in df.columns else [])]
    replace_table(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys), path, [date_col])
