"""Shared streaming utilities: fixed-schema file sources, checkpoints and idempotent batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from coverbook.feeds import Feed
from coverbook.operators.joins import SkewAwareJoin
from coverbook.session import new_isolated_session
from coverbook.sources.filesystem import FileSystem
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import CURRENT, Table, to_ddl_schema


@dataclass(frozen=True)
class StreamRunner:
    """Configures the source, sink and trigger of a streaming query.

    No query uses a watermark: a version may arrive arbitrarily late and must still be processed.

    Attributes:
        warehouse: Stores the stream's tables and, under ``_streams``, its checkpoint.
        inbox: The input directory. Each feed's Parquet files arrive under ``<inbox>/<feed name>``.
        every: The trigger interval, such as ``"5 minutes"``. If unset, the query processes all
            available data and stops; on restart it resumes from its checkpoint.
        files_per_batch: The maximum files per micro-batch, to split up a backlog.
        partitions: Overrides the session's shuffle partition count. Every batch commits each state
            partition, even an empty one, and the count is fixed when the query first starts.
    """

    warehouse: Warehouse
    inbox: str
    every: str | None = None
    files_per_batch: int | None = None
    partitions: int | None = None

    @cached_property
    def session(self) -> SparkSession:
        """The warehouse's session, or an isolated copy with the shuffle partition override."""
        spark = self.warehouse.spark
        if not self.partitions:
            return spark
        session = new_isolated_session(spark)
        session.conf.set("spark.sql.shuffle.partitions", self.partitions)
        return session

    def reader(self) -> DataStreamReader:
        """Return a stream reader that discovers new files recursively and reads each only once."""
        reader = self.session.readStream.option("recursiveFileLookup", True)
        # By default Spark ignores a new file whose timestamp is over a week older than the latest.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def read(
        self, feed: Feed, column_types: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a feed as a stream, by default with its business columns and ``loaded_at``."""
        schema = to_ddl_schema(column_types or CURRENT[feed].types)
        return self.reader().schema(schema).parquet(self._folder(feed))

    def read_once(self, name: str, table: Table) -> DataFrame:
        """Return a stream whose first batch is a snapshot of the table taken at the first start."""
        snapshot_dir = f"{self.warehouse.root}/_streams/{name}-start"
        fs = FileSystem(self.session, snapshot_dir)
        if not fs.exists(snapshot_dir):
            temp_dir = f"{snapshot_dir}-{uuid4().hex}"
            self.warehouse.read(table).write.parquet(temp_dir)
            fs.move(temp_dir, snapshot_dir)
        return self.session.readStream.schema(table.schema).parquet(snapshot_dir)

    def link(self, feeds: Sequence[Feed], parents: DataFrame) -> SkewAwareJoin:
        """Build a stream-static join to ``parents``, measuring skew on the rows received so far."""
        join_key = feeds[0].parent.key
        reader = self.session.read.schema(f"{join_key} bigint").option(
            "recursiveFileLookup", True
        )
        return SkewAwareJoin.measure(
            reader.parquet(*map(self._folder, feeds)), parents, join_key
        )

    def _folder(self, feed: Feed) -> str:
        feed_dir = f"{self.inbox}/{feed.name}"
        FileSystem(self.session, feed_dir).make_folder(feed_dir)
        return feed_dir

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

        After a failure Spark retries the last batch with the same rows, and ``write_batch`` gets
        the same batch name. Upserts are idempotent, as are slice writes under that name.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"{name}-{batch_id}")
            )
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )
