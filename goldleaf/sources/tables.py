"""Folders, names and table states of one warehouse.

A warehouse is a root folder with one sub-folder per layer (bronze, silver,
gold) and the session catalog's namespaces of the same names.  Silver
folders are overwritten in place.  Gold tables are replaced by publishing
a new state: the new rows are written to a fresh folder and the table name
is pointed at it, so a job can read the current state while writing the
next one and readers never see half a write.

A name in the catalog that points outside the warehouse's root belongs to
another one: it is neither taken for a state of this warehouse nor re-pointed.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from goldleaf.session import new_run_root

LAYERS = ("bronze", "silver", "gold")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None if it is not registered."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"].rstrip("/")
    return None


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p

    return norm(a) == norm(b)


def _under(path: str, folder: str) -> bool:
    """Whether a path is the folder or lies anywhere in it."""
    while len(path) >= len(folder):
        if _same_path(path, folder):
            return True
        path = path.rstrip("/").rpartition("/")[0]
    return False


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder's rows, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def delete_written(spark: SparkSession, folder: str, write_id: str) -> None:
    """Delete the files of one write from a folder, and the folder if nothing else is in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(path):
        if status.isFile() and (write_id in status.getPath().getName() or status.getPath().getName() == "_SUCCESS"):
            files.delete(status.getPath(), False)
    if not len(files.listStatus(path)):
        files.delete(path, False)


def _write_id(df: DataFrame) -> str:
    """What the names of all files of one write have in common."""
    return re.search(r"part-\d+-([0-9a-f-]{36})", df.inputFiles()[0].rsplit("/", 1)[1])[1]


#: Partitions that a task writes side by side; with more, it sorts its rows by partition first.
OPEN_PARTITIONS = 64


def write_partitioned(rows: DataFrame, column: str, folder: str, mode: str = "errorifexists", side_by_side: int = OPEN_PARTITIONS) -> None:
    """Write rows into a folder per value of ``column``, without sorting them where a task has few values."""
    conf, name = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, side_by_side)
    try:
        rows.write.mode(mode).partitionBy(column).parquet(folder)
    finally:
        conf.set(name, before)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_spec(column: str, part: str) -> str:
    """A partition in SQL, from the name of its folder."""
    value = unquote(part.split("=", 1)[1])
    if value == NULL_PARTITION:
        return f"`{column}`=null"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"`{column}`='{escaped}'"


def _partition_path(column: str, value) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def create_namespaces(spark: SparkSession, root: str, layers=LAYERS, suffix: str = "") -> None:
    """CREATE SCHEMA IF NOT EXISTS for each layer, located under the root."""
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}{suffix}` LOCATION '{root}/{layer}'")


def _require_external(spark: SparkSession, name: str) -> None:
    """Refuse to re-point or drop a managed table: its files belong to the catalog, not to us."""
    kind = spark.catalog.getTable(name).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"{name} is a {kind.lower()} table; goldleaf only re-points external tables")


def register_external(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", columns: str = "", nested: bool = False
) -> None:
    """Name a folder as an external table, idempotently.

    ``columns`` lists the table's columns as in SQL, if not all that the files
    have; ``nested`` also reads files in sub-folders.

    Creates the table if the name is free; if the name already points at
    another folder it is pointed at this one; otherwise nothing changes.
    A managed table of the same name is left alone (an error is raised).
    """
    namespace = name.split(".")[0] if "." in name else None
    if namespace and not spark.catalog.databaseExists(namespace):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION '{path.rsplit('/', 1)[0]}'")
    current = table_location(spark, name)
    if current is not None:
        _require_external(spark, name)
    if current is None:
        options = " OPTIONS (recursiveFileLookup 'true')" if nested else ""
        listed = f" ({columns})" if columns else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)}{listed} USING {fmt}{options} LOCATION '{path}'")
    elif not _same_path(current, path):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


@dataclass
class Warehouse:
    """Root folder and naming rules of the bronze, silver and gold layers.

    ``suffix`` is added to the layers' names in the catalog.  A warehouse made
    for one run has its own, so it never touches the tables of another.
    """

    spark: SparkSession
    root: str
    suffix: str = ""
    #: Whole table states that this object published: name -> (folder, id of the write), oldest first.
    states: dict[str, list[tuple[str, str]]] = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, new_run_root(spark, label), f"_{uuid.uuid4().hex[:12]}")

    def named(self, name: str) -> str:
        """A table's name in the catalog."""
        layer, table = name.split(".", 1)
        return f"{layer}{self.suffix}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def schema_location(self, dataset: str) -> str:
        return f"{self.root}/_schemas/{dataset}"

    def create_namespaces(self) -> None:
        create_namespaces(self.spark, self.root, suffix=self.suffix)

    # Silver: a folder replaced on each run, then named.
    def overwrite(self, df: DataFrame, layer: str, table: str, register_as: str | None = None) -> DataFrame:
        target = self.path(layer, table)
        df.write.mode("overwrite").parquet(target)
        if register_as:
            self.register(register_as, target)
        return self.spark.read.parquet(target)

    def location(self, name: str) -> str | None:
        """Where a table of this warehouse lies, or None before its first run; an error if the name is another's."""
        found = table_location(self.spark, self.named(name))
        if found is not None and not _under(found, self.root):
            raise ValueError(f"{self.named(name)} belongs to another warehouse: it lies in {found}, not in {self.root}")
        return found

    def register(self, name: str, path: str, **how) -> None:
        """Name a folder of this warehouse; see ``register_external``."""
        self.location(name)
        register_external(self.spark, self.named(name), path, **how)

    # Gold: versioned states behind a name.
    def table_folder(self, name: str) -> str:
        layer, table = name.split(".", 1)
        return self.path(layer, table.lower())

    def current(self, name: str) -> DataFrame | None:
        """Current state of a table of this warehouse, or None before its first run."""
        return None if self.location(name) is None else self.spark.table(self.named(name))

    def snapshot(self, name: str) -> DataFrame | None:
        """The current state of a table that isn't partitioned, which stays as it is when a newer one is published."""
        found = self.location(name)
        return None if found is None else self.spark.read.parquet(found)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def _new_version_folder(self, name: str) -> str:
        return f"{self.table_folder(name)}/v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new state of a table and point its name at it.

        Columns that the table didn't have are added; ones that ``df`` lacks become NULL.
        """
        current = self.current(name)
        folder = self._new_version_folder(name)
        df.write.mode("errorifexists").parquet(folder)
        known = {c.lower() for c in current.columns} if current is not None else set()
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name.lower() not in known]
        if current is not None and new:
            self.spark.sql(f"ALTER TABLE {_quote(self.named(name))} ADD COLUMNS ({', '.join(new)})")
        self.register(name, folder)
        state = self.spark.table(self.named(name))
        self.states.setdefault(name, []).append((folder, _write_id(state)))
        return state

    def versions(self, name: str) -> list[DataFrame]:
        """The states of a table that this object published and didn't remove, newest first."""
        return [self.spark.read.parquet(folder) for folder, _ in reversed(self.states.get(name, []))]

    def remove_old_versions(self, name: str, keep: int = 2) -> int:
        """Delete all but the newest states of a table, and return how many.

        Only files that this object wrote are deleted.  Anything else in their
        folders stays, and so do states of earlier runs.
        """
        if keep < 1:
            raise ValueError("the current state can't be removed")
        states = self.states.get(name, [])
        old = states[:-keep]
        for folder, write_id in old:
            delete_written(self.spark, folder, write_id)
            states.remove((folder, write_id))
        return len(old)

    def leftover_states(self, name: str) -> list[str]:
        """Folders of earlier states of a table that this object didn't publish."""
        spark, current = self.spark, self.location(name)
        path = spark._jvm.org.apache.hadoop.fs.Path(self.table_folder(name))
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        own = [folder for folder, _ in self.states.get(name, [])]
        folders = [s.getPath().toString() for s in found if s.isDirectory()]
        return sorted(f for f in folders if not any(_same_path(f, known) for known in (*own, current)))

    def publish_partitions(self, name: str, rows: DataFrame, column: str, touched: list | None = None) -> DataFrame:
        """Replace some partitions of a table partitioned by ``column``.

        ``rows`` holds the complete new contents of the ``touched``
        partitions and nothing else.  They are written to a fresh folder; other
        partitions keep their folders, so the cost follows the touched
        partitions, not the table.  The table's name is switched once all
        partitions of the next state are in place, so a reader sees all of a
        change or none of it.
        Creates the table on its first publish (``touched`` is not needed
        then: the partitions are discovered from the written folder).
        """
        spark = self.spark
        exists = self.current(name) is not None
        if exists and touched is not None and not touched:
            return spark.table(self.named(name))
        folder, layer_folder = self._new_version_folder(name), self.table_folder(name).rsplit("/", 1)[0]
        name = self.named(name)
        write_partitioned(rows, column, folder)
        if not exists:
            table_cols = [c for c in rows.columns if c != column] + [column]
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*table_cols).schema.fields)
            namespace = name.split(".")[0]
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION '{layer_folder}'")
            spark.sql(
                f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{folder}'"
            )
            spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        # Where each partition lies, from the file listings (no data is read).
        lies_in = lambda df: {folder.rsplit("/", 1)[1]: folder for folder in {unquote(f.rsplit("/", 1)[0]) for f in df.inputFiles()}}
        written = lies_in(spark.read.schema(rows.schema).parquet(folder))
        touched_paths = {_partition_path(column, value) for value in touched}
        kept = {part: at for part, at in lies_in(spark.table(name)).items() if part not in touched_paths}
        # The next state gets its partitions under a name of its own; then the names are switched.
        next_name = f"{name}_next_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE TABLE {_quote(next_name)} LIKE {_quote(name)} LOCATION '{folder}'")
        parts = [f"PARTITION ({_partition_spec(column, part)}) LOCATION '{at}'" for part, at in (kept | written).items()]
        if parts:
            spark.sql(f"ALTER TABLE {_quote(next_name)} ADD {' '.join(parts)}")
        # Only the catalog entry of an external table goes; its files stay.
        _require_external(spark, name)
        spark.sql(f"DROP TABLE {_quote(name)}")
        spark.sql(f"ALTER TABLE {_quote(next_name)} RENAME TO {_quote(name)}")
        spark.catalog.refreshTable(name)
        return spark.table(name)
