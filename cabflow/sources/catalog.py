"""Publish the processed layer as an external, partitioned catalog table.

The table only names the files: it is created with a ``LOCATION``, so
dropping it leaves the data, and its partitions are synchronised with the
directories on disk (added and dropped) by ``MSCK REPAIR TABLE ... SYNC
PARTITIONS``.  Only Spark's own session catalog is needed, no Hive service.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import PARTITION_COLUMNS, PICKUP_MONTH, PICKUP_YEAR
from cabflow.sources.dataset import PROCESSED_SCHEMA
from cabflow.sources.layout import is_under

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _details(spark: SparkSession, name: str) -> dict[str, str] | None:
    """What the catalog says of the table ``name``, or None if there is no such table."""
    if not spark.catalog.tableExists(_check_name(name)):
        return None
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that the table ``name`` shows."""
    known = _details(spark, name)
    if known is None:
        raise ValueError(f"there is no table {name}")
    return known["Location"]


def _quoted(path: str) -> str:
    return "'" + path.replace("'", "\\'") + "'"


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Let the external table ``name``, if it exists, name the files under ``location`` instead.

    Only the catalog changes; partitions are found again by :func:`sync_partitions`.
    """
    known = _details(spark, name)
    if known is None:
        return
    if known["Type"] != "EXTERNAL":
        raise ValueError(f"table {name} owns its files and can't be pointed elsewhere")
    for row in list_partitions(spark, name).collect():
        values = ", ".join(f"`{k}`={_quoted(v)}" for k, v in _parse_spec(row["partition"]).items())
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({values})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(location)}")


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType = PROCESSED_SCHEMA,
    partition_by: list[str] | None = None,
) -> None:
    """Create the external Parquet table ``name`` over ``location`` if it is absent.

    A table of that name over another folder is an error: it would go on
    showing the old data.
    """
    known = _details(spark, name)
    if known is not None and not (is_under(known["Location"], location) and is_under(location, known["Location"])):
        raise ValueError(f"table {name} exists over {known['Location']}, not over {location}")
    by = partition_by or list(PARTITION_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_check_name(name)} ({_ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in by)}) LOCATION {_quoted(location)}"
    )


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Register partition directories found on disk and drop listed ones that are gone."""
    spark.sql(f"MSCK REPAIR TABLE {_check_name(name)} SYNC PARTITIONS")


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """The catalog's partitions of ``name`` as ``pickup_year=<y>/pickup_month=<m>``."""
    return spark.sql(f"SHOW PARTITIONS {_check_name(name)}")


def partition_specs(processed: DataFrame) -> DataFrame:
    """The partition directory names that the processed rows occupy."""
    return (
        processed.select(PICKUP_YEAR, PICKUP_MONTH)
        .distinct()
        .select(
            F.concat(
                F.lit(f"{PICKUP_YEAR}="), F.col(PICKUP_YEAR).cast("string"),
                F.lit(f"/{PICKUP_MONTH}="), F.col(PICKUP_MONTH).cast("string"),
            ).alias("partition_spec")
        )
    )


def partition_actions(catalog_before: DataFrame, on_disk: DataFrame) -> DataFrame:
    """What synchronising does to each spec, compared as exact text.

    ``add`` for a directory the catalog lacks, ``drop`` for a listed spec with
    no directory (a zero-padded hand-made spec matches nothing), ``keep`` for
    both.
    """
    before = catalog_before.select("partition_spec").distinct().withColumn("listed", F.lit(True))
    disk = on_disk.select("partition_spec").distinct().withColumn("found", F.lit(True))
    action = F.when(F.col("listed").isNull(), "add").when(F.col("found").isNull(), "drop").otherwise("keep")
    return before.join(disk, "partition_spec", "full_outer").select("partition_spec", action.alias("action"))


def scan_period(spark: SparkSession, name: str, year: int, month: int | None = None) -> DataFrame:
    """Rows of one pickup year (and month) read through the partition columns.

    The predicate is on partition columns, so the scan lists and reads only the
    matching directories (``PartitionFilters`` in the plan).
    """
    cond = F.col(PICKUP_YEAR) == F.lit(year)
    if month is not None:
        cond = cond & (F.col(PICKUP_MONTH) == F.lit(month))
    return spark.table(_check_name(name)).where(cond)


def _parse_spec(spec: str) -> dict[str, str] | None:
    parts = {}
    for piece in spec.split("/"):
        if "=" not in piece:
            return None
        k, v = piece.split("=", 1)
        parts[k] = v
    return parts


def _normal_spec(spec: str, by: list[str]) -> str | None:
    """``spec`` with integer values unpadded, or None if it is not a spec of ``by``."""
    parts = _parse_spec(spec)
    if parts is None or list(parts) != by or not all(v.lstrip("-").isdigit() for v in parts.values()):
        return None
    return "/".join(f"{k}={int(v)}" for k, v in parts.items())


def partition_dirs(spark: SparkSession, root: str, by: list[str] | None = None) -> list[str]:
    """Partition directory specs under ``root`` that hold at least one data file.

    A file-system glob over directory names only; no data is read.
    """
    by = by or list(PARTITION_COLUMNS)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/" + "/".join(f"{c}=*" for c in by) + "/*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = set()
    for st in fs.globStatus(pattern) or []:
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            parts = str(st.getPath().getParent().toUri().getPath()).split("/")[-len(by):]
            found.add("/".join(parts))
    return sorted(found)


def recover_partitions(spark: SparkSession, name: str, root: str, catalog_before: DataFrame) -> DataFrame:
    """Bring the catalog's partitions of ``name`` in line with the directories under ``root``.

    Returns, per spec listed before or found on disk, ``add``, ``drop`` or
    ``keep`` (specs compared as text).  Listed specs with no directory are
    dropped from the catalog; a listed spec that only differs in padding from
    a real directory names the same partition and is left to the sync, which
    then registers every directory found.  The list of specs is catalog
    metadata, small whatever the data volume.
    """
    by = list(PARTITION_COLUMNS)
    disk = partition_dirs(spark, root, by)
    on_disk = spark.createDataFrame([(s,) for s in disk], "partition_spec string")
    actions = partition_actions(catalog_before, on_disk)
    disk_set = set(disk)
    for row in actions.where(F.col("action") == "drop").collect():
        normal = _normal_spec(row.partition_spec, by)
        if normal is None or normal in disk_set:
            continue
        values = ", ".join(f"`{k}`={int(v)}" for k, v in _parse_spec(normal).items())
        spark.sql(f"ALTER TABLE {_check_name(name)} DROP IF EXISTS PARTITION ({values})")
    sync_partitions(spark, name)
    return spark.createDataFrame(actions.collect(), "partition_spec string, action string")
