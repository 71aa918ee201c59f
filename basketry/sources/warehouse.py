"""Named tables and views in the session catalog, with atomic replacement.

A published name is a view over one immutable, versioned table. Replacing it
writes and checks a new version first and only then repoints the view, so a
failed write leaves readers on the old data. Tables live in a database whose
location is under the shared work folder, so the catalog owns their files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.session import shared_dir


class Warehouse:
    """One catalog database holding the versioned tables and views of a project."""

    def __init__(self, spark: SparkSession, database: str = "basketry", location: str | None = None):
        self.spark = spark
        self.database = database
        # (time, name, version) of what this object stored.
        self.versions: list[tuple[float, str, str]] = []
        # Without an explicit location, tables of this application live in a
        # folder of its own, so runs never meet each other's leftovers.
        app = spark.sparkContext.applicationId
        self.location = location or f"{shared_dir(spark)}/warehouse/{app}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def write_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Create (or replace) a plain managed table and return it read back."""
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.table(name)

    def append_table(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("append").format("parquet").saveAsTable(self.qualified(name))
        return self.table(name)

    def drop_table(self, name: str) -> None:
        """Drop a managed table this store created, files included."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def view(self, df: DataFrame, name: str) -> DataFrame:
        """Expose a lazy model by name for the current session."""
        df.createOrReplaceTempView(f"{self.database}__{name}")
        return self.spark.table(f"{self.database}__{name}")

    def _view_target(self, name: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('basketry.version')").collect()
        value = rows[0][1] if rows else None
        return None if value is None or "does not have property" in value else value

    def store(self, df: DataFrame, name: str, verify=None) -> str:
        """Write the rows of `df` as a new version of `name` that readers don't see yet.

        `verify(version_df)` may raise to abandon it. A version whose write or check
        fails is dropped. Returns the version's table name.
        """
        version = f"{name}__v{uuid.uuid4().hex[:12]}"
        try:
            written = self.write_table(df, version)
            if verify is not None:
                verify(written)
        except Exception:
            self.drop_table(version)
            raise
        self.versions.append((time.time(), name, version))
        return version

    def release(self, name: str, version: str) -> DataFrame:
        """Point the published `name` at a stored version, at once for all new readers.

        Earlier versions stay, so results opened before the switch can still be read.
        """
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"TBLPROPERTIES ('basketry.version' = '{version}') "
            f"AS SELECT * FROM {self.qualified(version)}"
        )
        return self.table(version)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store the rows of `df` for the caller's own use and return them; what readers see under `name` stays."""
        return self.table(self.store(df, name))

    def publish(self, df: DataFrame, name: str, verify=None) -> DataFrame:
        """Atomically replace the published `name` with the rows of `df`; returns those rows."""
        return self.release(name, self.store(df, name, verify))

    def drop_old_versions(self, older_than_seconds: float) -> list[str]:
        """Drop versions that this object wrote at least so long ago and that nothing published shows.

        Choose an age beyond the longest job that may still read an old version.
        """
        limit = time.time() - older_than_seconds
        live = {self._view_target(name) for name in {n for _, n, _ in self.versions} if self.exists(name)}
        old = [entry for entry in self.versions if entry[0] <= limit and entry[2] not in live]
        for entry in old:
            self.drop_table(entry[2])
            self.versions.remove(entry)
        return [version for _, _, version in old]
