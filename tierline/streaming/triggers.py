"""Running a stream writer under one of the supported triggers."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "availableNow"
ONCE = "once"
PROCESSING_TIME = "processingTime"
DEFAULT_INTERVAL = "10 seconds"


def run_with_trigger(writer: DataStreamWriter, mode: str = AVAILABLE_NOW, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Start ``writer`` with the trigger named by ``mode``.

    ``availableNow`` (the default) and ``once`` both take everything present, in
    as many micro-batches as the source's limits ask for, and block until done.
    Spark's own trigger of the name ``once`` is not used, as it ignores those
    limits. ``processingTime`` starts a micro-batch every ``interval`` and
    returns the running query for the caller to stop.
    """
    if mode == PROCESSING_TIME:
        return writer.trigger(processingTime=interval).start()
    if mode not in (AVAILABLE_NOW, ONCE):
        raise ValueError(f"unknown trigger mode {mode!r}")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
