"""The medallion warehouse: four namespaces of Parquet tables and views in the session catalog.

Tables are replaced by writing a new version directory and then pointing the catalog entry at
it (``ALTER TABLE ... SET LOCATION``). A failed or rejected write therefore leaves the previous
version readable. Every switch is also recorded in an append-only manifest, so a new session
can re-register the latest completed version of each table (:meth:`Warehouse.publish`).
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import AUDIT_SCHEMA, AUDIT_TABLE, NAMESPACES

SUCCESS = "SUCCESS"
FAILED = "FAILED"

_BATCH_SCHEMA = "version string, batch_id string"
_MANIFEST_SCHEMA = "relation string, location string, switch long"


class Warehouse:
    """Catalog tables under one root folder (on shared storage in a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = os.path.join(self.root, "_manifest")
        self.audit_path = os.path.join(self.root, "audit", "load_audit")
        self._audit_bound = False
        self._next_audit_id: int | None = None
        self._next_switch: int | None = None

    # --- namespaces and registration ----------------------------------------------------------

    def ensure_namespaces(self) -> None:
        existing = {d.name for d in self.spark.catalog.listDatabases()}
        for ns in NAMESPACES:
            if ns not in existing:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def _drop_if(self, name: str, view: bool) -> None:
        """Free a name that is now a view, or now a table. Tables are external, so their files stay."""
        if self.exists(name) and (self.spark.catalog.getTable(name).tableType == "VIEW") == view:
            self.spark.sql(f"DROP {'VIEW' if view else 'TABLE'} {name}")

    def _register(self, name: str, location: str) -> None:
        self._drop_if(name, view=True)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet "
                           f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")

    def _version_dir(self, name: str) -> str:
        ns, table = name.split(".")
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return os.path.join(self.root, ns, table, f"v-{stamp}-{uuid.uuid4().hex[:8]}")

    def _record(self, versions: dict[str, str]) -> None:
        if self._next_switch is None:
            try:
                last = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path).select(F.max("switch")).first()[0]
            except AnalysisException:  # no table has been written under this root yet
                last = None
            self._next_switch = (last or 0) + 1
        rows = [(name, location, self._next_switch) for name, location in versions.items()]
        self._next_switch += 1
        (self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path))

    # --- writes -------------------------------------------------------------------------------

    def write_version(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new version directory of ``name``; returns (location, row count).

        The row count comes from an ``Observation`` on the write itself, so the data is not
        scanned a second time.
        """
        location = self._version_dir(name)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(location)
        return location, int(obs.get["rows"])

    def publish_version(self, name: str, location: str) -> None:
        """Point the catalog entry at a completed version and record it in the manifest."""
        self.publish_versions({name: location})

    def publish_versions(self, versions: dict[str, str]) -> None:
        """Point several catalog entries at completed versions; one manifest append for all."""
        self.ensure_namespaces()
        for name, location in versions.items():
            self._register(name, location)
        self._record(versions)

    def replace_table(self, name: str, df: DataFrame,
                      validate: Callable[[DataFrame], None] | None = None, made_from: str | None = None) -> int:
        """Full refresh of ``name`` from ``df``; ``validate`` may reject the written version.

        The new version counts as holding the batches of the table that it was ``made_from``.
        """
        location, rows = self.write_version(name, df)
        if made_from is not None:
            self._mark(location, self._batches(self.location(made_from)))
        if validate is not None:
            validate(self.spark.read.parquet(location))
        self.publish_version(name, location)
        return rows

    def _batches(self, location: str) -> set[str]:
        """Ids of the batches that one version of a table holds completely."""
        try:
            marks = self.spark.read.schema(_BATCH_SCHEMA).parquet(f"{self.root}/_batches")
        except AnalysisException:  # no batch has been added under this root yet
            return set()
        return {r.batch_id for r in marks.where(F.col("version") == os.path.basename(location)).collect()}

    def has_batch(self, name: str, batch_id: str) -> bool:
        """Whether the batch was added completely to the current version of ``name``.

        A full refresh makes a new version, which holds no batch yet.
        """
        return batch_id in self._batches(self.location(name))

    def mark_batch(self, name: str, batch_id: str) -> None:
        self._mark(self.location(name), {batch_id})

    def _mark(self, location: str, batch_ids: set[str]) -> None:
        if batch_ids:
            rows = [(os.path.basename(location), b) for b in batch_ids]
            self.spark.createDataFrame(rows, _BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_batches")

    def batch(self, name: str, batch_id: str) -> DataFrame:
        """The rows that the current version of ``name`` has from a batch; raises if there is none."""
        return self.spark.read.schema(self.table(name).schema).parquet(self._batch_folder(name, batch_id))

    def batch_rows(self, name: str, batch_id: str) -> int:
        """How many rows the current version of ``name`` has from a batch, marked or not."""
        try:
            return self.batch(name, batch_id).count()
        except AnalysisException:  # the folder doesn't exist
            return 0

    def _batch_folder(self, name: str, batch_id: str) -> str:
        return f"{self.location(name)}/batch-{quote(batch_id, safe='')}"

    def add_batch(self, name: str, df: DataFrame, batch_id: str) -> int:
        """Add ``df`` to the current version of ``name``, once for each ``batch_id``; returns its rows.

        The batch has a folder of its own. A write that failed leaves no visible rows there, so rows
        found there come from a write that was finished but not marked, and aren't written again. If
        the writer died while files were being moved into place, their number differs from that of
        ``df``; this raises, as nothing is deleted here.
        """
        folder, rows = self._batch_folder(name, batch_id), self.batch_rows(name, batch_id)
        if self.has_batch(name, batch_id):
            return rows
        if rows:
            if rows != df.count():
                raise RuntimeError(f"{folder} holds part of a batch; remove it and load the batch again")
        else:
            obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(folder)
            rows = int(obs.get["rows"])
        self.mark_batch(name, batch_id)
        self.spark.catalog.refreshTable(name)
        return rows

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
            F.col("col_name") == "Location").select("data_type").collect()
        return rows[0][0]

    def create_view(self, name: str, sql: str) -> None:
        self.ensure_namespaces()
        self._drop_if(name, view=False)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(name)

    # --- audit --------------------------------------------------------------------------------

    def _ensure_audit(self) -> None:
        """Bind the catalog's audit table to this warehouse's append-only audit folder."""
        if self._audit_bound:
            return
        self.ensure_namespaces()
        (self.spark.createDataFrame([], AUDIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.audit_path))
        self._register(AUDIT_TABLE, self.audit_path)
        self._audit_bound = True

    def log_audit(self, target_table: str, status: str, rows_processed: int) -> int:
        """Append one audit row; ``audit_id`` is one more than the largest so far."""
        first = self._audit_ids(1)
        self._append_audit(self.spark.createDataFrame(
            [(first, target_table, status, int(rows_processed), dt.datetime.now())], AUDIT_SCHEMA))
        return first

    def log_audits(self, rows: DataFrame) -> None:
        """Append an audit row for each of ``rows`` (target table, status, rows processed), in their order."""
        place = F.monotonically_increasing_id() + self._audit_ids(rows.count())
        self._append_audit(rows.coalesce(1).select(
            place.alias("audit_id"), "target_table", "status", "rows_processed",
            F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("execution_time")))

    def _append_audit(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(self.audit_path)
        self.spark.catalog.refreshTable(AUDIT_TABLE)

    def _audit_ids(self, count: int) -> int:
        """The first of ``count`` new audit ids."""
        self._ensure_audit()
        if self._next_audit_id is None:
            last = self.spark.read.parquet(self.audit_path).select(F.max("audit_id")).first()[0]
            self._next_audit_id = (last or 0) + 1
        self._next_audit_id += count
        return self._next_audit_id - count

    def audit_rows(self, audit_ids: list[int]) -> DataFrame:
        if not audit_ids:  # there may be no audit table to read
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return (self.spark.read.parquet(self.audit_path).where(F.col("audit_id").isin(audit_ids))
                .orderBy("audit_id"))

    # --- re-registration ------------------------------------------------------------------------

    def latest_versions(self) -> dict[str, str]:
        """The latest recorded location of each table (the manifest has one row per switch)."""
        try:
            m = self.spark.read.parquet(self.manifest_path)
        except AnalysisException:  # no table has been written under this root yet
            return {}
        latest = m.groupBy("relation").agg(
            F.max_by("location", "switch").alias("location"))
        return {r["relation"]: r["location"] for r in latest.collect()}

    def publish(self, views: dict[str, str]) -> None:
        """Create the namespaces, register every table at its latest version, create views."""
        self.ensure_namespaces()
        for name, location in self.latest_versions().items():
            self._register(name, location)
        self._ensure_audit()
        for name, sql in views.items():
            self.create_view(name, sql)
