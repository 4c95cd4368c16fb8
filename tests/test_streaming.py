"""The weekly-totals stream counts every line once: in any order, after a restart and after a replay."""

import os
import tempfile

import pandas as pd

from tests.frames import assert_frames_equal, data_dir, duck_sql
from weekcast.plans.preprocess import WEEKLY_SALES_SQL
from weekcast.plans.incremental import incremental_weekly_sales
from weekcast.streaming.weekly_totals import add_batch, read_totals, start_weekly_totals


def test_restart_and_redelivery_match_batch_totals(spark):
    src = os.path.join(data_dir("odd"), "daily_sales.parquet")
    lines = pd.read_parquet(src)  # as the rows come, not by loaded_at
    step = -(-len(lines) // 4)
    chunks = [lines[i:i + step] for i in range(0, len(lines), step)]
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming, table, ckpt = (os.path.join(work, n) for n in ("incoming", "totals", "checkpoint"))
    os.makedirs(incoming)

    def deliver(name, frame):
        frame.to_parquet(os.path.join(incoming, f"{name}.parquet"), index=False)

    deliver("part-0", chunks[0])
    deliver("part-1", chunks[1])
    start_weekly_totals(spark, incoming, table, ckpt, max_files_per_trigger=1).awaitTermination()
    first = read_totals(spark, table).count()
    assert first > 0

    # The query is stopped; new lines arrive, plus a re-delivered copy of an earlier batch.
    deliver("part-2", chunks[2])
    deliver("part-3", chunks[3])
    loaded = chunks[1]["loaded_at"]
    deliver("part-4-redelivered", chunks[1].assign(loaded_at=(loaded + pd.Timedelta(days=9)).astype("datetime64[us]")))
    start_weekly_totals(spark, incoming, table, ckpt, max_files_per_trigger=1).awaitTermination()

    got = read_totals(spark, table).toPandas()
    want = duck_sql(data_dir("odd"), WEEKLY_SALES_SQL)
    assert_frames_equal(got, want, keys=["item_id", "week_end"])

    # A batch that was written but not committed runs again under its number.
    add_batch(table)(spark.read.parquet(os.path.join(incoming, "part-4-redelivered.parquet")), 4)
    assert_frames_equal(read_totals(spark, table).toPandas(), want, keys=["item_id", "week_end"])


def test_job_resumes_in_a_given_folder(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    first = incremental_weekly_sales(spark, data_dir("odd"), folder).toPandas()
    again = incremental_weekly_sales(spark, data_dir("odd"), folder).toPandas()
    want = duck_sql(data_dir("odd"), WEEKLY_SALES_SQL)
    assert_frames_equal(first, want, keys=["item_id", "week_end"])
    assert_frames_equal(again, want, keys=["item_id", "week_end"])
