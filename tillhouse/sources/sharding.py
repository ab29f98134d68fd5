"""Large keyed tables, sharded so that an upsert rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse.sources.warehouse import Release, Warehouse

SHARD_COLUMN = "shard"
_WRITERS_PER_SHARD = 8


@dataclass(frozen=True)
class ShardedTable:
    """A table range-partitioned by a sequential ID.

    Most changes affect recent IDs, which fall in only a few partitions. Ranges are assigned modulo
    ``shards``, which caps the partition count regardless of how the IDs are distributed. The
    partitioning scheme must not change once the table has been written.
    """

    name: str
    id_column: str
    ids_per_range: int = 10_000_000
    shards: int = 1024

    def read(self, source: Warehouse | Release) -> DataFrame:
        return source.read(self.name).drop(SHARD_COLUMN)

    def touched_by(self, changes_df: DataFrame) -> set[int]:
        """Return the IDs of the shards affected by ``changes_df``. Rows with a null ID are ignored."""
        return {
            shard_id
            for (shard_id,) in changes_df.select(self._shard())
            .dropna()
            .distinct()
            .collect()
        }

    def read_shards(
        self, warehouse: Warehouse, shard_ids: set[int], schema: StructType
    ) -> DataFrame:
        return warehouse.read_partitions(self.name, schema, shard_ids.__contains__)

    def replace_shards(
        self, release: Release, shard_ids: set[int], df: DataFrame
    ) -> DataFrame:
        """Overwrite the given shards with ``df`` and return its rows with the ``shard`` column added.

        Every row must belong to one of those shards.
        """
        salt = pmod(xxhash64(self.id_column), lit(_WRITERS_PER_SHARD))
        rebalanced_df = df.withColumns(
            {SHARD_COLUMN: self._shard(), "_writer": salt}
        ).hint("rebalance", SHARD_COLUMN, "_writer")
        return release.replace_partitions(
            self.name,
            rebalanced_df.drop("_writer"),
            SHARD_COLUMN,
            shard_ids.__contains__,
        )

    def merge(
        self,
        release: Release,
        changes_df: DataFrame,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> tuple[set[int], DataFrame]:
        """Rewrite the shards affected by ``changes_df`` by applying ``merge_fn`` to their existing rows.

        Returns the affected shard IDs and the merged rows.
        """
        shard_ids = self.touched_by(changes_df)
        return shard_ids, self.replace_shards(
            release,
            shard_ids,
            merge_fn(self.read_shards(release.warehouse, shard_ids, schema)),
        )

    def _shard(self) -> Column:
        return pmod(
            floor(col(self.id_column) / self.ids_per_range), lit(self.shards)
        ).cast("int")
