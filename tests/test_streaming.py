"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelrank.operators.bounded import create_small_dataframe
from panelrank.sources import files
from panelrank.streaming import bars
from panelrank.streaming.bars import stream_clean_bars, stream_indicator_state
from panelrank.streaming.batch_table import BatchTable
from panelrank.streaming.scoring import score_stream
from panelrank.streaming.sentiment import stream_daily_sentiment
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    day,
    run_sql_definition,
    make_data_dir,
)

FILES = 4


class LandingSimulator:
    """A copy of the input tables in which one table arrives incrementally, file by file."""

    def __init__(self, target_dir, source_dir, name, ordered_by=None):
        self.data_dir = make_data_dir(target_dir, like=source_dir, **{name: None})
        self._folder = target_dir / f"{name}.parquet"
        self._landed = 0
        self._folder.mkdir()
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        sort_keys = (
            table[ordered_by].to_pandas()
            if ordered_by
            else pd.Series(np.random.default_rng(12).random(len(table)))
        )
        file_indices = np.ceil(sort_keys.rank(method="dense", pct=True) * FILES) - 1
        self._files = [
            table.filter((file_indices == i).to_numpy()) for i in range(FILES)
        ]

    def land(self, num_files):
        for file_index in range(self._landed, self._landed + num_files):
            path = self._folder / f"{file_index}.parquet"
            pq.write_table(self._files[file_index], path)
            os.utime(path, (1_700_000_000 + file_index,) * 2)
        self._landed += num_files


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch was committed."""
    commits_dir = output_dir / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    for commit_file in commits_dir.glob(f"*{last_commit.name}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    ("job", "table", "ordered_by"),
    [
        (stream_clean_bars, "price_bars", None),
        (stream_indicator_state, "price_bars", None),
        (stream_indicator_state, "price_bars", "trade_date"),
        (stream_daily_sentiment, "news_responses", None),
        (score_stream, "feature_rows", "landed_at"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, tmp_path, job, table, ordered_by
):
    landing = LandingSimulator(tmp_path / "data", odd_dir, table, ordered_by)
    out_dir = tmp_path / "out"
    for _ in range(2):
        landing.land(2)
        actual = job(
            spark,
            landing.data_dir,
            str(out_dir),
            **({} if job is score_stream else {"files_per_batch": 1}),
        )
        assert_same_rows(actual, run_sql_definition(landing.data_dir, job.__name__))
        remove_last_commit(out_dir)


def test_crash_between_table_commits_causes_no_data_loss_or_duplicates(
    spark, small_dir, tmp_path, monkeypatch
):
    landing = LandingSimulator(tmp_path / "data", small_dir, "price_bars", "fetched_at")
    landing.land(FILES)
    original_write_json = files.write_json

    def fail_on_second_state_commit(session, path, content):
        if "/state/" in path and path.endswith("1.json"):
            raise InterruptedError
        original_write_json(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_json", fail_on_second_state_commit)
        stream_indicator_state(
            spark, landing.data_dir, f"{tmp_path}/out", files_per_batch=1
        )
    resumed_df = stream_indicator_state(spark, landing.data_dir, f"{tmp_path}/out")
    assert_same_rows(
        resumed_df, run_sql_definition(small_dir, "stream_indicator_state")
    )


def test_only_revised_history_triggers_replay_with_bucket_pruning(
    spark, tmp_path, monkeypatch
):
    def ingest(name, *rows):
        cols = (
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "adj_close",
            "volume",
        )
        records = [
            {"bar_id": n, "ticker": t, "trade_date": day(d)} | dict.fromkeys(cols, v)
            for n, t, d, v in rows
        ]
        pq.write_table(
            arrow_table("price_bars", records),
            tmp_path / "price_bars.parquet" / f"{name}.parquet",
        )
        expected = run_sql_definition(str(tmp_path), "stream_indicator_state")
        assert_same_rows(
            stream_indicator_state(spark, str(tmp_path), f"{tmp_path}/out"), expected
        )
        return sorted(row.ticker for row in replays[-1].collect())

    def spy_revised_tickers(*args):
        replays.append(original_revised_tickers(*args))
        return replays[-1]

    replays = []
    original_revised_tickers = bars._revised_tickers
    monkeypatch.setattr(bars, "_revised_tickers", spy_revised_tickers)
    (tmp_path / "price_bars.parquet").mkdir()
    assert (
        ingest(
            "first",
            *(
                (100 + 10 * i + d, t, d, 5.0 + d)
                for i, t in enumerate("ABCD")
                for d in (0, 2, 3)
            ),
        )
        == []
    )
    duplicate = (900, "A", 2, 1.0)
    unchanged = (1, "B", 2, 7.0)
    revision = (2, "C", 2, 1.0)
    backfill = (901, "D", 1, 1.0)
    assert ingest(
        "second", duplicate, (902, "A", 4, 2.0), unchanged, revision, backfill
    ) == ["C", "D"]
    history = bars.bar_history(spark, f"{tmp_path}/out")
    input_files = [
        history.read(keys=keys).inputFiles()
        for keys in (None, replays[-1].filter("ticker = 'C'"))
    ]
    assert [
        len({Path(file).parent.name for file in paths}) for paths in input_files
    ] == [4, 1]


def test_tiered_compaction_keeps_every_version_readable(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    schema = "key bigint, total bigint"
    table = BatchTable(spark, str(tmp_path), schema, sum_by_key, segments_per_merge=2)
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        table.commit(batch_id, lambda: create_small_dataframe(spark, [(7, 1)], schema))
    versions = [table.read(as_of) for as_of in (*range(6), None)]
    assert [[row.total for row in version.collect()] for version in versions] == [
        [n] for n in range(1, 8)
    ]
    segment_counts = [
        len({Path(file).parent for file in version.inputFiles()})
        for version in versions
    ]
    assert segment_counts == [1, 1, 2, 1, 2, 2, 3]

    BatchTable(spark, str(tmp_path), schema, sum_by_key).forget_before(6)
    assert len(list((tmp_path / "segments").iterdir())) == 11
    table.forget_before(6)
    assert (
        len(list((tmp_path / "segments").iterdir())) == 3
        and table.read().first().total == 7
    )
