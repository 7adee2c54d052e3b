"""Stream incoming files and apply each micro-batch to a release exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbledger.errors import DataQualityError
from plumbledger.sources.csv_files import READ_OPTIONS
from plumbledger.sources.filesystem import exists
from plumbledger.sources.releases import Release
from plumbledger.sources.schemas import SCHEMAS
from plumbledger.sources.workspace import scratch_block, new_scratch_path

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Feed:
    """Source, sink and trigger configuration for a streaming job.

    Each table's files arrive in `<inbox>/<table>/` as 'parquet' or as 'csv' with a header. Without
    a trigger `interval` such as '5 minutes', the job processes the available files and stops. In
    both modes, a restart resumes from the checkpoint in `output`, so each job needs its own `output`.

    `state_partitions` overrides the session's shuffle partition count, which is sized for large
    tables rather than small state. It cannot be changed after the job's first run.
    """

    spark: SparkSession
    inbox: str
    output: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        options = READ_OPTIONS if self.file_format == "csv" else {}
        reader = self.spark.readStream.format(self.file_format).schema(SCHEMAS[table])
        reader = reader.options(maxFilesPerTrigger=self.files_per_batch, **options)
        return reader.load(f"{self.inbox}/{table}")

    def published(self) -> Release:
        """Return the job's release as of its last committed batch."""
        return Release(self.spark, self.output)

    def start(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[Release, DataFrame], None],
        output_mode: str = "append",
        *,
        store_batch: bool = True,
    ) -> StreamingQuery:
        """Run `apply_batch` on each micro-batch of `stream_df` and publish its writes atomically.

        The manifest records the last committed batch id, so a batch replayed after a restart is
        not applied twice. `store_batch` materializes each batch first, which computes it once for
        all outputs and commits its streaming state even on a replay. Disable it only for streams
        that are a plain scan of the input files.
        """
        checkpoint = f"{self.output}/_checkpoint"
        if "last_batch" in self.published().report and not exists(
            self.spark, checkpoint
        ):
            raise DataQualityError(
                f"{checkpoint} is gone, so new files cannot be told from old ones"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_block(self.spark):
                if store_batch:
                    path = new_scratch_path(self.spark, "batch")
                    batch.write.parquet(path)
                    batch = self.spark.read.schema(batch.schema).parquet(path)
                release = self.published()
                if batch_id > release.report.get("last_batch", -1):
                    apply_batch(release, batch)
                    release.remember(last_batch=batch_id)
                    release.publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        # The query copies the session config at startup, so the setting can be restored afterwards.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, self.state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
