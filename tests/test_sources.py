"""Tests for readers, writers and their error handling."""

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from panelrank.errors import (
    JobError,
    MissingColumnError,
    MissingInputError,
    TooLargeError,
)
from panelrank.operators.bounded import collect_bounded
from panelrank.plans import evaluation, ingest, portfolio
from panelrank.sources import files
from panelrank.sources.bars import first_complete_bars, stack_quote_columns
from panelrank.sources.csv_files import read_csv, write_csv
from tests.helpers import (
    NAN,
    as_pandas,
    assert_same_rows,
    day,
    run_sql_definition,
    make_data_dir,
    read_csv_dataset,
    run_sql,
)


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "N/A",
        "null",
        '"',
        '""',
        '\\"',
        "\\",
        "a,b",
        "#x",
        "\n",
        "\r",
        "x\r\ny",
        " é😀 ",
        "\t",
        "\0",
        '"a"\n',
    ]
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        2e-3,
        1 / 3,
        1e23,
        9007199254740993.0,
    ] * 2
    table = pa.table(
        {
            "text": texts,
            "number": numbers,
            "date": [day(i) for i in range(18)],
            "again": texts,
        }
    )
    df = spark.createDataFrame(table)
    write_csv(df, f"{tmp_path}/out")
    assert (
        read_csv(spark, f"{tmp_path}/out", df.schema)
        .orderBy("date")
        .toArrow()
        .to_pylist()
        == table.to_pylist()
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "bars.csv").write_text("note,trade_date,ticker\nx,2024-01-01,A\n")
    key_schema = StructType.fromDDL("ticker string, trade_date date")
    assert [
        tuple(row)
        for row in read_csv(spark, f"{tmp_path}/bars.csv", key_schema).collect()
    ] == [("A", day(0))]
    assert read_csv(spark, f"{tmp_path}/bars.csv").dtypes[1] == ("trade_date", "date")
    with pytest.raises(MissingColumnError, match="volume"):
        read_csv(spark, f"{tmp_path}/bars.csv", StructType.fromDDL("volume double"))
    with pytest.raises(MissingInputError):
        read_csv(spark, f"{tmp_path}/absent", key_schema)


def test_write_csv_overwrites_datasets_but_not_unrelated_files(spark, tmp_path):
    for num_rows in (3, 2):
        write_csv(spark.range(num_rows), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(JobError, match="holds notes.txt"):
            write_csv(spark.range(1), str(target))
    assert len(read_csv_dataset(tmp_path)) == 2


def test_bar_cleaning_is_idempotent(spark, odd_dir):
    clean_df = ingest.clean_bars(spark, odd_dir)
    assert_same_rows(first_complete_bars(clean_df), clean_df)


def test_rerun_after_partial_merge_adds_no_duplicates(spark, small_dir, tmp_path):
    early_batches = run_sql(
        small_dir, "FROM quote_batches QUALIFY trade_date <= median(trade_date) OVER ()"
    )
    ingest.merge_quote_batches(
        spark,
        make_data_dir(tmp_path / "data", like=small_dir, quote_batches=early_batches),
        str(tmp_path),
    )
    for _ in range(2):
        assert_same_rows(
            ingest.merge_quote_batches(spark, small_dir, str(tmp_path)),
            run_sql_definition(small_dir, "merge_quote_batches"),
        )


def test_failed_table_creation_leaves_no_files(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        files.create_table_if_not_exists(
            spark,
            f"{tmp_path}/table",
            lambda: spark.range(9).selectExpr("int(raise_error('stopped'))"),
        )
    assert files.list_names(spark, str(tmp_path)) == []


def test_wide_quote_downloads_are_unpivoted(spark):
    first = pa.table(
        {
            "trade_date": [day(0)],
            "A|close_price": [1.0],
            "A|volume": [5],
            "B.X|close_price": [NAN],
        }
    )
    second = pa.table({"trade_date": [day(1)], "C|dividends": [0.5]})
    stacked_df = stack_quote_columns(
        [spark.createDataFrame(first), spark.createDataFrame(second)]
    )
    rows = stacked_df.select(
        "ticker", "trade_date", "close_price", "volume", "dividends"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        ("A", day(0), 1.0, 5.0, None),
        ("B.X", day(0), None, None, None),
        ("C", day(1), None, None, 0.5),
    ]


def test_malformed_news_responses_are_reported(spark, odd_dir, tmp_path):
    ingest.parse_news_articles(spark, odd_dir, str(tmp_path))
    reported = read_csv_dataset(tmp_path / "unreadable_responses")
    assert sorted(reported.response_id) == [
        offset + i for offset in (0, 100) for i in (2, 3, 5, 6, 7, 8)
    ]


def test_liquidity_scenario_requires_volume_column(spark, small_dir, tmp_path):
    bars_without_volume = run_sql(
        small_dir, "SELECT * EXCLUDE (volume) FROM price_bars"
    )
    with pytest.raises(MissingColumnError, match="volume"):
        portfolio.sensitivity_report(
            spark,
            make_data_dir(tmp_path, like=small_dir, price_bars=bars_without_volume),
        )


def test_backtest_requires_champion_model(spark, small_dir, tmp_path):
    non_champion_trees = run_sql(
        small_dir, "FROM ranker_trees WHERE model_name <> 'champion'"
    )
    with pytest.raises(MissingInputError, match="champion"):
        portfolio.backtest_saved_ranker(
            spark,
            make_data_dir(tmp_path, like=small_dir, ranker_trees=non_champion_trees),
        )


def test_top_ten_lists_are_written_per_model_for_any_date(spark, odd_dir, tmp_path):
    top_ten = as_pandas(
        evaluation.last_day_top_ten(spark, odd_dir, str(tmp_path), date=day(9))
    )
    assert set(top_ten.trade_date) == {day(9)}
    for model_name, rows in top_ten.groupby("model_name"):
        assert list(
            read_csv_dataset(tmp_path / f"top_ten_{model_name}").ticker
        ) == list(rows.sort_values("rank_position").ticker)
    assert (
        evaluation.last_day_top_ten(spark, odd_dir, str(tmp_path), date=day(5)).count()
        == 0
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooLargeError, match="ids"):
        collect_bounded(spark.range(4), 3, "ids")
