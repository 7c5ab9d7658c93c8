"""Target namespace and tables in a catalog of the session, stored as Parquet.

A database may be named with its catalog, as in ``spark_catalog.hr``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Folders of table versions that this process has made.
_made_here: set[str] = set()


def split_name(name: str) -> list[str]:
    """The parts of a name: catalog (if given), database and table."""
    return name.replace("`", "").split(".")


def qualified(database: str, table: str) -> str:
    return ".".join(f"`{part}`" for part in [*split_name(database), table])


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(".".join(split_name(table)))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the target namespace if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    name = ".".join(f"`{part}`" for part in split_name(database))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def forget_database(spark: SparkSession, database: str) -> None:
    """Remove a database and its tables from the catalog; the files under their own folders stay.

    A later session finds them again through :func:`create_target_tables`.
    """
    name = ".".join(f"`{part}`" for part in split_name(database))
    for row in spark.sql(f"SHOW TABLES IN {name}").collect():
        if not row.isTemporary:
            spark.sql(f"DROP TABLE {qualified(database, row.tableName)}")
    spark.sql(f"DROP DATABASE {name}")


def new_location(root: str, table: str) -> str:
    """A fresh folder for a new version of ``table``'s files."""
    location = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex[:12]}"
    _made_here.add(location)
    return location


def remove_superseded(spark: SparkSession, table: str, root: str) -> list[str]:
    """Delete the older versions of ``table``'s files that this process made; return those that others made."""
    base = f"{root.rstrip('/')}/{folder_name(table)}"
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    current, left = table_location(spark, table).rstrip("/").rsplit("/", 1)[-1], []
    for status in files.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("v-") or name == current:
            continue
        if f"{base}/{name}" in _made_here:
            files.delete(status.getPath(), True)
        else:
            left.append(f"{base}/{name}")
    return left


def _record_path(spark: SparkSession, root: str, table: str):
    """The file under ``root`` that names the current folder of ``table``, and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{folder_name(table)}/current.txt")
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_name(table: str) -> str:
    """The folder under the root that holds all versions of ``table``."""
    return table.replace("`", "").replace(".", "_")


def record_location(spark: SparkSession, root: str, table: str, location: str) -> None:
    """Note under ``root`` which folder ``table`` reads from, so that a new catalog can find it.

    The note is written beside the old one and takes its place in one step, so a
    run that stops here leaves either of them whole.
    """
    path, files = _record_path(spark, root, table)
    fresh = path.suffix(f".{uuid.uuid4().hex[:8]}")
    out = files.create(fresh, True)
    out.write(bytearray(location.encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(path.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(fresh), files.makeQualified(path), overwrite)


def recorded_location(spark: SparkSession, root: str, table: str) -> str | None:
    """The folder last noted for ``table`` under ``root``, if any."""
    path, files = _record_path(spark, root, table)
    if not files.exists(path):
        return None
    return spark.read.text(path.toString(), wholetext=True).first()[0]


def switch_table(spark: SparkSession, table: str, location: str, root: str) -> None:
    """Make ``table`` read from ``location``, in this catalog and in later ones."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")
    record_location(spark, root, table, location)


def create_target_tables(
    spark: SparkSession,
    database: str,
    schemas: Mapping[str, Mapping[str, str] | str | None],
    root: str,
) -> list[str]:
    """Create each table that has a definition and does not exist yet; return the names created.

    A definition is either a column mapping (``{name: type}``), stored as
    Parquet under ``root``, or complete ``CREATE TABLE IF NOT EXISTS`` text,
    run as given. Entries without one are skipped; an empty mapping only
    logs a warning.

    A table that this catalog doesn't know but that has files under ``root``
    from an earlier session is registered with those files and not created.
    """
    if not schemas:
        log.warning("no target tables to create")
        return []
    created = []
    for name, columns in schemas.items():
        if not columns:
            log.info("no definition for %s; skipped", name)
            continue
        full = qualified(database, name)
        if table_exists(spark, full):
            continue
        if isinstance(columns, str):
            spark.sql(columns)
            created.append(name)
            continue
        cols = ", ".join(f"`{c}` {t}" for c, t in columns.items())
        known = recorded_location(spark, root, full)
        location = known or new_location(root, folder_name(full))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet LOCATION '{location}'")
        if known is None:
            record_location(spark, root, full, location)
            created.append(name)
    return created


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table currently reads from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {table} has no location")
