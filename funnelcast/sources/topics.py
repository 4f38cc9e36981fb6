"""Event topics backed by Kafka or a Parquet folder. Both use the same four-column message schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from funnelcast.schemas import MESSAGES, SCHEMAS
from funnelcast.sources import files
from funnelcast.sources.tables import stream_parquet

MAX_KAFKA_PARTITIONS = 2**16
KAFKA_BATCH_MESSAGES = 50_000_000


class Topic(Protocol):
    def publish(self, events_df: DataFrame) -> None:
        """Publish each ``payload`` keyed by ``session_id``, preserving ``position`` order within a session."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset. Within a session, ``log_offset`` increases in arrival order."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in a folder. Concurrent publishers are not supported.

    Files are consumed in write order. Set ``files_per_batch`` only if that matches each session's offset order;
    otherwise the consumer will fail. When it is unset, each micro-batch reads all new files and the consumer
    processes them in bounded chunks in offset order.
    """

    path: str
    files_per_batch: int | None = None

    def publish(self, events_df: DataFrame) -> None:
        messages_df = events_df.select(
            (col("position") + self._next_offset(events_df.sparkSession)).alias(
                "log_offset"
            ),
            current_timestamp().alias("received_at"),
            col("session_id").alias("session_key"),
            "payload",
        )
        messages_df.sortWithinPartitions("log_offset").write.mode("append").parquet(
            self.path
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, SCHEMAS[MESSAGES], self.files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        files.validate_paths_exist(spark, "Message log", self.path)
        return spark.read.schema(SCHEMAS[MESSAGES]).parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not files.exists(spark, self.path):
            return 0
        return (
            self.read(spark).agg(coalesce(F.max("log_offset") + 1, lit(0))).first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package; ``options`` are passed through to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, events_df: DataFrame) -> None:
        to_kafka_records(events_df).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        # Crawler traffic can create a hot Kafka partition; minPartitions splits it across several tasks.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
            maxOffsetsPerTrigger=str(KAFKA_BATCH_MESSAGES),
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def to_kafka_records(events_df: DataFrame) -> DataFrame:
    """Convert events to Kafka records, partitioned by session because Kafka only guarantees order per producer."""
    sorted_df = events_df.repartition("session_id").sortWithinPartitions("position")
    return sorted_df.select(
        col("session_id").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets are per partition, so encode both into a unique ``log_offset``."""
    return records_df.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("log_offset"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("session_key"),
        col("value").cast("string").alias("payload"),
    )
