"""Topics backed by Kafka, or by Parquet files for replay. Both use the ``TOPIC_LOG`` schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tickloom.session import get_parallelism
from tickloom.sources.inputs import stream_parquet
from tickloom.sources.schemas import TOPIC_LOG

_ORDER_HEADER = "frame_seq"


@dataclass(frozen=True)
class ParquetBroker:
    """A Parquet log partitioned by topic. Each record is published exactly once."""

    path: str

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        return (
            records.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return stream_parquet(spark, self.path, TOPIC_LOG).filter(
            col("topic").isin(*topics)
        )

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return (
            spark.read.schema(TOPIC_LOG)
            .parquet(self.path)
            .filter(col("topic").isin(*topics))
        )


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka cluster; requires Spark's Kafka connector. Records are published at least once.

    A new subscriber starts at the latest offset of each partition and does not fail on data loss.
    ``options`` are passed to the connector and override the defaults. With ``in_frame_order``, records
    published by the collector use their frame sequence number as the offset, matching ``ParquetBroker``.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    in_frame_order: bool = False

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self.publish_options())
        )

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        # A high-volume symbol skews one partition, so split its offset range across several tasks.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", get_parallelism(spark)
        )
        return from_kafka(
            reader.options(**self.subscribe_options(topics)).load(), self.in_frame_order
        )

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        options = {**self.subscribe_options(topics), "startingOffsets": "earliest"}
        return from_kafka(
            spark.read.format("kafka").options(**options).load(), self.in_frame_order
        )

    def publish_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.linger.ms": "5",
            "kafka.compression.type": "lz4",
            **self.options,
        }

    def subscribe_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            **self.options,
        }


Broker = ParquetBroker | KafkaTopics


def from_kafka(messages: DataFrame, in_frame_order: bool = False) -> DataFrame:
    offset = col("offset")
    if in_frame_order:
        order_header = get(
            F.filter("headers", lambda header: header["key"] == _ORDER_HEADER), 0
        )
        offset = coalesce(order_header["value"].cast("string").try_cast("long"), offset)
    return messages.select(
        col("partition").cast("long").alias("partition_no"),
        offset.alias("log_offset"),
        col("timestamp").alias("logged_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
        "topic",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to Kafka messages. Tasks publish in parallel, so a header stores the frame arrival order."""
    order_header = struct(
        lit(_ORDER_HEADER).alias("key"),
        col("log_offset").cast("string").cast("binary").alias("value"),
    )
    return records.select(
        "topic",
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        array(order_header).alias("headers"),
    )
