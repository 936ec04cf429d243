"""Log rows that arrive after their window has closed, which Spark would otherwise drop silently."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MAX_EPOCH_MILLIS, add_seconds, floor_time
from tickloom.sources import files
from tickloom.sources.parquet import cached
from tickloom.sources.store import Store
from tickloom.streaming.runtime import Pace, start


def with_window_end(df: DataFrame, time_col: str, window_seconds: int) -> DataFrame:
    return df.withColumn(
        "window_end", add_seconds(floor_time(time_col, window_seconds), window_seconds)
    )


def start_late_row_log(
    df: DataFrame, store: Store, job_name: str, mode: Pace, trigger_seconds: int
) -> StreamingQuery:
    """Write input rows whose ``window_end`` is at or before the job's watermark to ``late_rows/<job_name>``.

    Start this before the job itself. In LIVE mode the two queries poll independently, so they may evaluate a row near
    the watermark one trigger apart. If the job has run in FINAL mode, any new row raises an error instead.
    """
    initial_watermark_ms = _read_committed_watermark(store, job_name)

    def log_late_rows(batch_df: DataFrame, batch_id: int) -> None:
        if watermark_ms := (
            _read_committed_watermark(store, job_name)
            if mode is Pace.LIVE
            else initial_watermark_ms
        ):
            with cached(
                batch_df.filter(unix_millis("window_end") <= watermark_ms)
            ) as late_df:
                if not late_df.count():
                    return
                if watermark_ms > MAX_EPOCH_MILLIS:
                    raise RuntimeError(
                        f"{job_name} has closed all windows in {store.root}; new input needs a new folder"
                    )
                store.save(f"late_rows/{job_name}/batch_id={batch_id}", late_df)

    return start(
        df.writeStream.foreachBatch(log_late_rows),
        store,
        f"{job_name}_late_rows",
        mode,
        trigger_seconds,
    )


def _read_committed_watermark(store: Store, job_name: str) -> int:
    """Return the watermark of the job's last committed batch in epoch milliseconds, or 0 if there is none."""
    checkpoint = store.progress_path(job_name)
    if commits := files.list_matching_paths(
        store.spark, f"{checkpoint}/commits", "[0-9]*"
    ):
        _, metadata, *_ = files.read_text(
            store.spark, f"{checkpoint}/offsets/{max(map(int, commits))}"
        ).splitlines()
        return json.loads(metadata)["batchWatermarkMs"]
    return 0
