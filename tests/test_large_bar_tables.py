"""Test that indicator jobs use less disk and return the same rows for inputs of a million or more raw bars."""

import pyarrow.parquet as pq
import pytest

from panelrank.plans import indicators
from panelrank.sources import bars
from panelrank.sources.tables import BAR_VALUES, read_table, table_path
from tests.helpers import assert_same_rows
from tests.test_plan_shapes import shuffle_keys

MILLION = 1_000_000


def make_landed_bars(spark, num_rows, ticker_expr, day_offset_expr, first_id=0):
    """Generate synthetic bars with distinct values in each row."""
    return spark.range(first_id, first_id + num_rows).selectExpr(
        "id AS bar_id",
        f"string({ticker_expr}) AS ticker",
        f"date_add(DATE'2024-01-01', int({day_offset_expr})) AS trade_date",
        *(f"double(id + 1) AS {name}" for name in BAR_VALUES),
    )


def write_bars(df, data_dir):
    df.write.parquet(table_path(data_dir, "price_bars"))
    return str(data_dir)


def written_codecs(df, output_dir):
    df.write.parquet(str(output_dir))
    footers = map(pq.read_metadata, output_dir.glob("part-*"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture(scope="module")
def repeated_dir(spark, odd_dir, tmp_path_factory):
    """Write the edge-case bars, bars with a null ticker or date, and a million rows that share 40 keys."""
    edge_case_df = read_table(spark, odd_dir, "price_bars").drop("fetched_at")
    null_key_df = make_landed_bars(
        spark, 4, "NULL", "nullif(id % 3, 0)", first_id=2 * MILLION
    )
    skewed_df = make_landed_bars(
        spark, MILLION, "'OFTEN'", "id % 40", first_id=3 * MILLION
    )
    return write_bars(
        edge_case_df.unionByName(null_key_df).unionByName(skewed_df),
        tmp_path_factory.mktemp("repeated"),
    )


def test_bars_with_few_duplicates_are_shuffled_once(spark, tmp_path, capsys):
    data_dir = write_bars(
        make_landed_bars(spark, MILLION, "id div 250", "id % 250 % 240"), tmp_path
    )
    for job in (indicators.all_indicators_filled, indicators.bollinger_bands):
        job(spark, data_dir).explain()
        plan = capsys.readouterr().out
        assert len(shuffle_keys(plan)) == plan.count("Sort [") == 1


def test_skewed_ticker_is_deduplicated_before_shuffle_by_ticker(
    spark, repeated_dir, monkeypatch
):
    dedup_inputs = []
    deduplicate = bars.first_complete_bars
    monkeypatch.setattr(
        bars,
        "first_complete_bars",
        lambda df: dedup_inputs.append(df) or deduplicate(df),
    )
    raw_df = read_table(spark, repeated_dir, "price_bars")
    assert_same_rows(bars.bar_histories(raw_df), deduplicate(raw_df), atol=0, rtol=0)
    assert [df.filter("ticker = 'OFTEN'").count() for df in dedup_inputs] == [
        MILLION,
        40,
    ]


def test_filled_indicators_are_written_losslessly_with_zstd(
    spark, repeated_dir, tmp_path
):
    original_conf = spark.conf.getAll
    assert written_codecs(
        indicators.all_indicators_filled(spark, repeated_dir), tmp_path / "large"
    ) == {"ZSTD"}
    assert spark.conf.getAll == original_conf

    unskewed_df = read_table(spark, repeated_dir, "price_bars").filter(
        f"bar_id < {3 * MILLION + 40}"
    )
    expected = indicators.all_indicators_filled(
        spark, write_bars(unskewed_df, tmp_path)
    )
    assert expected.sparkSession is spark
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "large")), expected, atol=0, rtol=0
    )


def test_session_with_explicit_parquet_codec_is_reused(spark, repeated_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert (
        indicators.all_indicators_filled(session, repeated_dir).sparkSession is session
    )
