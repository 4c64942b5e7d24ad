"""Start and monitor a job's streaming queries."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql.streaming import DataStreamWriter

# Limits how much work is reprocessed after a failure. Remaining files go into later micro-batches.
FILES_PER_BATCH = 1000


def run_streams(
    output_dir: str, interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run the named `writers` concurrently. If one fails, stop the others and raise its error."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as stack:
        active_queries = []
        for name, writer in writers.items():
            checkpoint_dir = f"{output_dir}/checkpoints/{name}"
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
            )
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
