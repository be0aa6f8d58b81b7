"""Read and write topic dumps: folders of JSON Lines files of raw payloads, ordered only by file name and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.arrivals import ARRIVAL, MESSAGES, with_arrival
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordered import preceding_sum, with_running_columns
from tallyhouse.schemas import TIME
from tallyhouse.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.messages import distinct_messages

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_FILES = 99_999


def write_dump(messages_df: DataFrame, folder: str, num_files: int) -> None:
    """Write deduplicated messages, one per line in arrival order, to about ``num_files`` files in a new folder.

    Line breaks in a payload become tabs, which are equivalent JSON whitespace. A null payload becomes an empty line.
    """
    ranged_df = with_arrival(
        distinct_messages(messages_df), MESSAGES
    ).repartitionByRange(min(num_files, _MAX_FILES), *ARRIVAL)
    line = F.translate(F.coalesce("payload", F.lit("")), "\r\n", "\t\t")
    ranged_df.sortWithinPartitions(*ARRIVAL).select(line).write.text(folder)


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as a message, with the file path as ``origin`` and its modification time as ``received_at``.

    ``arrival_seq`` is the 1-based line number across the whole dump. It is not comparable between dumps, so ``source``
    identifies the dump by a content hash. Numbering sorts only the per-split line counts, not the lines themselves.
    """
    lines_df = spark.read.text(folder, lineSep="\n").select(
        F.col("value").alias("payload"),
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "origin"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").cast(TIME).alias("received_at"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines_df, metrics = materialize_with_metrics(
        lines_df, content=F.sum(F.xxhash64("origin", "payload").cast("decimal(20)"))
    )
    split_key = ["origin", "split"]
    counts_df = materialize(
        lines_df.groupBy(*split_key).agg(
            F.min("row").alias("first_row"), F.count("*").alias("lines")
        )
    )
    offsets_df = materialize(
        with_running_columns(
            counts_df, [], split_key, lines_before=preceding_sum(F.col("lines"))
        )
    )
    return join_summary(lines_df, offsets_df, split_key).select(
        F.expr("lines_before + row - first_row + 1").alias("arrival_seq"),
        "received_at",
        "payload",
        "origin",
        F.lit(f"dump {metrics['content']}").alias("source"),
    )
