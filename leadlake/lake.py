"""Storage layout of the data lake's layers."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from leadlake.feeds import Feed
from leadlake.operators.event_days import DAY_PARTITIONS, DAY_SCHEMA
from leadlake.session import new_shared_path
from leadlake.sources.tables import Table, TableSpec


@dataclass(frozen=True)
class Lake:
    """A data lake root on any Hadoop-compatible file system, bound to a Spark session.

    Directory layout::

        landing/<feed>/*.csv     read-only CSV input files
        inbox/<feed>/*.parquet   typed input files for the streaming queries
        <database>/<table>/      Parquet tables: source, curated, consumption and so on
        reports/<name>/          exported text files
        models/<name>/           fitted models
        progress/<stream>/       streaming checkpoints

    Storage paths are the stable interface; the catalog only maps names to them. ``landing_root``
    overrides the default landing location, for example to load a specific snapshot.
    """

    spark: SparkSession
    root: str
    landing_root: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, new_shared_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def landing_folder(self, feed: Feed) -> str:
        return f"{self.landing_root or self.path('landing')}/{feed.name}"

    def inbox_folder(self, feed: Feed) -> str:
        return self.path("inbox", feed.name)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self.path(*spec.name.split("."))).as_stored()

    def source(self, feed: Feed) -> Table:
        """Return the feed's cleaned source table."""
        return self._day_table(f"source.{feed.name}_src", feed)

    def source_with_landings(self, feed: Feed) -> Table:
        """Return the cleaned source table with ``landed_at``, which is set only on merged rows."""
        spec = self.source(feed).spec
        return self.table(
            replace(spec, schema=f"{feed.schema}, landed_at timestamp, {DAY_SCHEMA}")
        )

    def raw_source(self, feed: Feed) -> Table:
        """Return the feed's raw source table, which has the same schema as the cleaned table."""
        return self._day_table(f"source.{feed.name}_pq", feed)

    def _day_table(self, name: str, feed: Feed) -> Table:
        return self.table(
            TableSpec(name, f"{feed.schema}, {DAY_SCHEMA}", DAY_PARTITIONS)
        )
