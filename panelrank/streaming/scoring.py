"""Score a stream of feature rows and release rankers without restarting it."""

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from panelrank.errors import JobError
from panelrank.operators.bounded import broadcast_per_date, create_small_dataframe
from panelrank.operators.cleaning import dedup_panel
from panelrank.plans.serving import daily_picks
from panelrank.ranker.registry import ModelRegistry, load_ranker
from panelrank.runtime import keeps_state, resolve_output_dir
from panelrank.sources.recommendation_store import (
    RecommendationStore,
    flag_new_recommendations,
)
from panelrank.sources.tables import FEED, read_table
from panelrank.streaming.landing import process_batches, read_landed

RELEASES = "champion, challenger@2025-08-01T00:00Z"


@keeps_state
def score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifact_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming features and append each date's top five to the ``recommendations`` store exactly once.

    A date is scored on its first delivery (the rows with its earliest ``landed_at``) by the ranker
    active at that time. Each batch reads all available files, so a delivery may span multiple files
    as long as they appear together. Each batch also rereads ``artifact_dir``, so a new release needs
    no restart. Dates already in the store are skipped, so late rows and replayed batches have no
    effect. Returns the contents of the store.
    """
    registry = ModelRegistry(spark, artifact_dir or data_dir)
    store = _score_landed_files(
        spark,
        data_dir,
        registry,
        resolve_output_dir(spark, output_dir, "score_stream"),
        every,
    )
    return flag_new_recommendations(
        store.read(), read_table(spark, data_dir, "stored_recommendations")
    )


@keeps_state
def release_ranker_while_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifact_dir: str | None = None,
    releases: str = RELEASES,
    every: str | None = None,
) -> DataFrame:
    """Publish saved rankers to the ``models`` registry and score each date with the one active when it lands.

    ``releases`` lists rankers in ``artifact_dir`` as NAME or NAME@TIMESTAMP; those already published are
    skipped. Scoring works as in ``score_stream``, and ``release_ranker`` can add further releases while
    it runs. Each date is scored once, by a single ranker. Returns the stored rows with their ``model_name``.
    """
    folder = resolve_output_dir(spark, output_dir, "release_while_scoring")
    release_ranker(spark, artifact_dir or data_dir, f"{folder}/models", releases)
    store = _score_landed_files(
        spark, data_dir, ModelRegistry(spark, f"{folder}/models"), folder, every
    )
    return store.read().drop("recommendation_id", "created_at", "model_version")


def release_ranker(
    spark: SparkSession, data_dir: str, registry_dir: str, releases: str
) -> DataFrame:
    """Publish rankers saved in ``data_dir`` to a registry, and return all of its releases.

    ``releases`` is a comma-separated list of NAME (effective immediately) or NAME@TIMESTAMP (effective
    for data landing from that ISO timestamp on). Publishing is idempotent, so rolling back to an
    earlier ranker requires a new timestamp.
    """
    source = ModelRegistry(spark, data_dir)
    registry = ModelRegistry(spark, registry_dir)
    for name, _, timestamp in (
        spec.strip().partition("@") for spec in releases.split(",")
    ):
        try:
            serves_from = (
                dt.datetime.fromisoformat(timestamp).isoformat() if timestamp else None
            )
        except ValueError:
            raise JobError(f"{timestamp} is not an ISO date or time") from None
        ranker = load_ranker(spark, data_dir, name)
        matches = (
            r
            for r in registry.published()
            if (r.model_name, r.serves_from) == (name, serves_from)
        )
        if not any(
            registry.load(release).digest == ranker.digest for release in matches
        ):
            registry.publish(ranker, source.current().pipeline, serves_from)
    release_rows = (
        (r.version, r.model_name, r.serves_from) for r in registry.published()
    )
    return create_small_dataframe(
        spark, release_rows, "model_version int, model_name string, serves_from string"
    )


def _score_landed_files(
    spark: SparkSession,
    data_dir: str,
    registry: ModelRegistry,
    output_dir: str,
    every: str | None,
) -> RecommendationStore:
    registry.load(registry.current(), FEED)
    stream = read_landed(spark, data_dir, "feature_rows")
    store = RecommendationStore(
        f"{output_dir}/recommendations",
        read_table(spark, data_dir, "stored_recommendations"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = batch_df.withColumn("landed_at", unix_micros("landed_at"))
        arrivals = store.without_stored_dates(
            batch_df.groupBy("trade_date").agg(F.min("landed_at"))
        ).collect()
        arrival_times = [
            dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(microseconds=micros)
            for _, micros in arrivals
        ]
        by_release = defaultdict(list)
        for release, arrival in zip(
            registry.in_service(arrival_times), arrivals, strict=True
        ):
            by_release[release].append(arrival)
        picks = []
        for release, release_arrivals in by_release.items():
            first_arrivals = broadcast_per_date(
                create_small_dataframe(
                    spark, release_arrivals, "trade_date date, landed_at bigint"
                )
            )
            features_df = dedup_panel(
                batch_df.join(first_arrivals, ["trade_date", "landed_at"], "left_semi")
            )
            picks.append(
                daily_picks(registry.load(release, FEED).score(features_df), release)
            )
        if picks:
            store.append(reduce(DataFrame.unionByName, picks))

    process_batches(stream, process_batch, f"{output_dir}/progress", every)
    return store
