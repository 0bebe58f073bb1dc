"""Reader settings shared by all streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of about this size to limit the progress lost on failure.
BYTES_PER_BATCH = 64 * 2**30


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    By default Spark skips files more than a week older than the newest one, which would drop late-arriving
    files copied in with their original modification time.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
