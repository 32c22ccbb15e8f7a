"""Process a stream in micro-batches with exactly-once semantics.

Spark's checkpoint records the files of a micro-batch before it is processed and replays the same
batch after an interruption. Each batch comes with a `Mark`, which a table stores in the same commit
as the rows, so a table that has already committed the batch skips the replay.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tidemere.functions.names import percent_decode_sql
from tidemere.sources.files import (
    FILES_PER_GROUP,
    compute_listing_fingerprint,
    read_files,
    reading_listed,
    stream_file_names,
)
from tidemere.storage import Folder
from tidemere.tables import Mark

Sink = Callable[[DataFrame, Mark], object]

# Holds an empty marker file for each source listing fingerprint that a completed run has fully processed.
_CAUGHT_UP = "caught-up"


def run_stream(
    stream: DataFrame, checkpoint: Folder, sink: Sink, every: str | None = None
) -> int:
    """Pass all available data to `sink` and return the number of micro-batches processed.

    If `every` is a trigger interval such as '1 minute', run until the query is stopped. Exceptions
    from the sink are re-raised unwrapped, and the failed batch is replayed on the next run.
    """
    processed_ids: list[int] = []
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            sink(batch_df, Mark(_get_source_name(checkpoint), batch_id))
        except Exception as error:
            errors.append(error)
            raise
        processed_ids.append(batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.path
    )
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    try:
        writer.start().awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    return len(processed_ids)


def process_new_files(
    folder: Folder,
    checkpoint: Folder,
    sink: Sink,
    files_per_group: int = FILES_PER_GROUP,
) -> int:
    """Pass the rows of all Parquet files not yet processed by a completed run to `sink` as a single batch.

    Only file paths are streamed. The files are then loaded with a batch read, so the schema is inferred
    from them and column pruning applies to every scan. No stream is started if the folder listing
    is unchanged since a completed run.
    """

    def process_file_batch(files_df: DataFrame, mark: Mark) -> None:
        with reading_listed(folder.spark, files_df, files_per_group) as rows:
            if rows is not None:
                sink(rows, mark)

    fingerprint = compute_listing_fingerprint(folder)
    if (checkpoint / _CAUGHT_UP / fingerprint).exists():
        return 0
    n_batches = run_stream(stream_file_names(folder), checkpoint, process_file_batch)
    (checkpoint / _CAUGHT_UP).write_text(fingerprint, "")
    return n_batches


def list_ingested_files(checkpoint: Folder, marks: Mapping[str, int]) -> DataFrame:
    """List the files (`written_at`, `file_path`) that `process_new_files` ingested into a table with these marks."""
    schema = "path string, timestamp long, batchId long"
    source_log = read_files(checkpoint.spark, [checkpoint / "sources"], schema, "json")
    ingested = source_log.filter(
        source_log.batchId <= marks.get(_get_source_name(checkpoint), -1)
    )
    return ingested.selectExpr(
        "timestamp AS written_at", f"{percent_decode_sql('path')} AS file_path"
    ).distinct()


def _get_source_name(checkpoint: Folder) -> str:
    """Build a source name from the query ID. A new checkpoint restarts batch IDs at 0, but has a new query ID."""
    return f"stream-{json.loads(checkpoint.read_text('metadata'))['id']}"


def with_cached_batch(sink: Sink) -> Sink:
    """Persist each micro-batch in memory or on disk for a sink that scans it several times.

    Losing an executor only requires re-reading its files.
    """

    def cached_sink(batch_df: DataFrame, mark: Mark) -> None:
        batch_df.persist()
        try:
            sink(batch_df, mark)
        finally:
            batch_df.unpersist()

    return cached_sink
