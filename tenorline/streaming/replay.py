"""Replay an archive of numbered lines through a streaming job as a sequence of micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit

from tenorline import schemas
from tenorline.operators.ranking import numbered
from tenorline.runtime import ScratchTables
from tenorline.sources import files
from tenorline.sources.snapshots import Snapshots
from tenorline.streaming.job import StreamingJob


def replay_in_batches(
    job: StreamingJob, lines: DataFrame, landing_dir: str, num_batches: int
) -> None:
    """Stream ``lines`` to ``job`` in ``num_batches`` equal batches ordered by ``line_no``, then call ``job.settle``.

    Given ``n`` lines, line ``i`` (zero-based) goes to batch ``num_batches * i // n``. Each batch is written
    to a directory under ``landing_dir`` after the previous one completes. A rerun resumes where the job stopped.
    """
    if num_batches < 1:
        raise ValueError("A replay needs at least one batch")
    spark = job.spark
    landing_snapshots = Snapshots(job.spark, landing_dir, schemas.SCORED_LINES)
    num_cores = spark.sparkContext.defaultParallelism
    files.make_dir(spark, landing_dir)
    source = (
        spark.readStream.schema(schemas.SCORED_LINES)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    with ScratchTables(spark, "replay") as scratch:
        numbered_lines = numbered(lines, ["line_no"], "place", scratch.table)
        batch_id_col = call_function(
            "div", (col("place") - 1) * num_batches, lit(max(numbered_lines.count(), 1))
        )
        query = job.start(source, interval="100 milliseconds")
        try:
            for batch_id in range(num_batches):
                # A batch is a contiguous range of the sorted lines; repartition it to write enough files for all cores.
                landing_snapshots.publish(
                    numbered_lines.filter(batch_id_col == batch_id).repartitionByRange(
                        num_cores, "place"
                    ),
                    batch_id,
                )
                query.processAllAvailable()
        finally:
            query.stop()
    job.settle()
