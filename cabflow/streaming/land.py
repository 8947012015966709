"""Land raw files continuously, each exactly once."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabflow.schema import RAW_WITH_SOURCE, SOURCE_FILE
from cabflow.streaming.fs import exists


def land_stream(stream: DataFrame, raw_root: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Append arriving rows, unchanged, to the raw layer by ``source_file``.

    The Parquet file sink records every committed micro-batch in its own
    metadata log and the source records which files it has read in the
    checkpoint, so after a restart no file is read twice and no batch is
    written twice.  ``once`` processes what is available and stops.  The sink
    skips batch ids it has committed, so a new checkpoint over an output that
    another one fills would lose files; this is refused.
    """
    spark = stream.sparkSession
    if exists(spark, posixpath.join(raw_root, "_spark_metadata")) and not exists(spark, posixpath.join(checkpoint, "metadata")):
        raise ValueError(f"{raw_root!r} was filled under another checkpoint than {checkpoint!r}")
    w = (
        stream.select(*RAW_WITH_SOURCE)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(SOURCE_FILE)
        .outputMode("append")
    )
    if once:
        w = w.trigger(availableNow=True)
    return w.start(raw_root)
