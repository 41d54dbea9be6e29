"""Message topics with one envelope and two transports.

``KafkaTopic`` is the deployment transport (it needs the Spark Kafka
connector on the classpath). ``FileTopic`` keeps the same envelope
(``key, value, topic, partition, offset, timestamp``) in a Parquet folder; it
needs nothing beyond Spark and backs tests and replays. Both offer the same
four operations: batch read, stream read, batch append and stream append.

A file topic has a single writer. Each appended batch gets partitions from a
hash of the key (so one key always goes to one partition) and offsets that
continue where the previous append stopped, as recorded in a small log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.operators.indexing import with_row_index
from creditflow.schemas import ENVELOPE
from creditflow.sources.presence import if_present
from creditflow.streaming.sinks import start_query


class FileTopic:
    """A topic stored as Parquet files of envelope rows in ``path``."""

    def __init__(self, spark: SparkSession, path: str, name: str, partitions: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.partitions = partitions

    def read(self) -> DataFrame:
        return self.spark.read.schema(ENVELOPE).parquet(self.path)

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """All messages from the earliest, then new ones as files are added."""
        reader = self.spark.readStream.format("parquet").schema(ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(self.path)

    @property
    def _offset_log(self) -> str:
        # A hidden folder: topic reads and file streams skip names starting with "_".
        return f"{self.path}/_offsets"

    def _next_offset(self) -> int:
        """The first offset of the next batch, from the small log each append keeps."""
        log = if_present(lambda: self.spark.read.schema("next_offset bigint").parquet(self._offset_log))
        logged = None if log is None else log.agg(F.max("next_offset")).first()[0]
        if logged is not None:
            return int(logged)
        messages = if_present(self.read)
        latest = None if messages is None else messages.agg(F.max("offset")).first()[0]
        return 0 if latest is None else int(latest) + 1

    def envelope(self, messages: DataFrame, timestamp: Column | None = None,
                 first_offset: int = 0) -> DataFrame:
        """Key/value rows in the envelope, partitioned by key hash."""
        stamped = messages.withColumn(
            "timestamp", timestamp if timestamp is not None else F.current_timestamp())
        indexed = with_row_index(stamped, "_row")
        return indexed.select(
            "key", "value", F.lit(self.name).alias("topic"),
            F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int").alias("partition"),
            (F.col("_row") + F.lit(first_offset)).alias("offset"),
            F.col("timestamp").cast("timestamp").alias("timestamp"))

    def append(self, messages: DataFrame, timestamp: Column | None = None) -> None:
        """Append key/value rows as one batch of messages.

        The next free offset is read from a one-row-per-append log rather than
        from every stored message, so an append costs in proportion to its batch. The
        batch's offsets are taken in that log before any message is written: an append
        that fails leaves a gap, and no offset is ever given twice.
        """
        first = self._next_offset()
        # Counting, numbering and writing read the batch three times; keep it once.
        messages.persist()
        try:
            taken = self.spark.createDataFrame([(first + messages.count(),)], "next_offset bigint")
            taken.coalesce(1).write.mode("append").parquet(self._offset_log)
            self.envelope(messages, timestamp, first).write.mode("append").parquet(self.path)
        finally:
            messages.unpersist()

    def append_stream(self, messages: DataFrame, checkpoint: str,
                      timestamp: Column | None = None, available_now: bool = True) -> StreamingQuery:
        """Continuously append key/value rows; each micro-batch is one append.

        Delivery is at least once, like a Kafka sink: a batch replayed after a
        failure between its write and its commit is appended again.
        """

        def write_batch(batch: DataFrame, _epoch: int) -> None:
            self.append(batch, timestamp)

        writer = messages.writeStream.option("checkpointLocation", checkpoint) \
            .foreachBatch(write_batch)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return start_query(writer, messages.sparkSession)


class KafkaTopic:
    """A Kafka topic; needs the Spark Kafka connector package at run time."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str,
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self) -> DataFrame:
        return (self.spark.read.format("kafka").options(**self.options)
                .option("subscribe", self.name).option("startingOffsets", "earliest")
                .load().select(*ENVELOPE.fieldNames()))

    def read_stream(self, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = (self.spark.readStream.format("kafka").options(**self.options)
                  .option("subscribe", self.name).option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*ENVELOPE.fieldNames())

    def append(self, messages: DataFrame, timestamp: Column | None = None) -> None:
        (messages.select("key", "value").write.format("kafka").options(**self.options)
         .option("topic", self.name).save())

    def append_stream(self, messages: DataFrame, checkpoint: str,
                      timestamp: Column | None = None, available_now: bool = False) -> StreamingQuery:
        writer = (messages.select("key", "value").writeStream.format("kafka")
                  .options(**self.options).option("topic", self.name)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return start_query(writer, messages.sparkSession)
