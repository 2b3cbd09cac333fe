"""Readers for a previous ranker's score log, used by evaluation, backtests and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.scalars import is_finite
from panelrank.operators.cleaning import filter_labelled
from panelrank.sources.tables import read_table


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log rows that have a finite score, without deduplicating."""
    return read_table(spark, data_dir, "score_log").filter(is_finite("score"))


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log rows that have a finite score and a realised return, without deduplicating."""
    return filter_labelled(read_scores(spark, data_dir))
