"""Tables stored in blocks of neighbouring ids, so that a load rewrites only the blocks it touches.

Shop ids are handed out in order, so the rows of one load share a few blocks,
however long the history is. A rewritten block goes to a new folder; the old one
stays as it is. A commit lists the folder that each block of every table has from
then on, and is written last. Readers follow the newest commit, so a load that
fails half-way leaves all tables as they were, and several tables change at once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "table_name string, block long, folder string"
#: The block of rows without an id.
NO_ID = -2**62


@dataclass(frozen=True)
class BlockStore:
    """Tables under one ``root``; ``width`` ids share a block. One writer at a time."""

    spark: SparkSession
    root: str
    width: int = 1_000_000

    def block_of(self, key: str | Column) -> Column:
        key = F.col(key) if isinstance(key, str) else key
        return F.coalesce(F.floor(key / self.width).cast("long"), F.lit(NO_ID))

    def blocks_of(self, rows: DataFrame, key: str) -> list[int]:
        """The blocks that the rows' ids fall into: at most one for each ``width`` ids."""
        return [r.block for r in rows.select(self.block_of(key).alias("block")).distinct().collect()]

    def version(self) -> int:
        """The number of the newest commit; -1 before any."""
        try:
            newest = self.spark.read.parquet(f"{self.root}/commits").agg(F.max("version")).first()[0]
        except AnalysisException:
            return -1
        return -1 if newest is None else newest

    def folders(self, version: int | None = None) -> dict[tuple[str, int], str]:
        """The folder of each (table, block) as of a commit, by default the newest."""
        version = self.version() if version is None else version
        if version < 0:
            return {}
        rows = self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits/version={version}").collect()
        return {(r.table_name, r.block): r.folder for r in rows}

    def read(self, table: str, schema, blocks: list[int] | None = None, version: int | None = None) -> DataFrame:
        """A table as of a commit, or only those of its ``blocks``; files of others are not even listed."""
        wanted = None if blocks is None else set(blocks)
        paths = [f"{self.root}/{table}/{folder}/block={block}" for (name, block), folder in self.folders(version).items()
                 if name == table and (wanted is None or block in wanted)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, changes: dict[str, tuple[DataFrame, str, list[int] | None]]) -> int:
        """Replace blocks of tables, all at once, and return the commit's number.

        changes: for each table its new rows, the id column that decides their block, and
        the blocks that these rows replace; None replaces the whole table. A replaced
        block without new rows is gone.
        """
        version = self.version()
        folders = self.folders(version)
        for table, (rows, key, blocks) in changes.items():
            folder = uuid.uuid4().hex
            path = f"{self.root}/{table}/{folder}"
            rows = rows.withColumn("block", self.block_of(key))
            rows.repartitionByRange("block", key).sortWithinPartitions("block", key).write.partitionBy("block").parquet(path)
            gone = None if blocks is None else set(blocks)
            folders = {k: f for k, f in folders.items() if k[0] != table or (gone is not None and k[1] not in gone)}
            written = self.spark.read.schema("block long").parquet(path).distinct().collect()
            folders |= {(table, r.block): folder for r in written}
        listed = self.spark.createDataFrame([(*k, f) for k, f in folders.items()], COMMIT)
        listed.coalesce(1).write.parquet(f"{self.root}/commits/version={version + 1}")
        return version + 1
