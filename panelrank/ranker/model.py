"""Scoring and persistence for trained rankers, stored as the tables ``ranker_inputs`` and ``ranker_trees``."""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from panelrank.errors import MissingInputError
from panelrank.functions.scalars import text
from panelrank.operators.batches import as_matrix
from panelrank.operators.bounded import collect_bounded, create_small_dataframe
from panelrank.ranker.trees import Tree
from panelrank.sources.tables import SCHEMAS, read_table, table_path
from panelrank.transforms.scaling import Scaler

log = logging.getLogger(__name__)

SERVING_MODEL = "champion"
MAX_SAVED_ROWS = 50_000


@dataclass(frozen=True)
class Ranker:
    """A tree ensemble that scores a row by summing each tree's prediction on the scaled features."""

    name: str
    scaler: Scaler
    trees: tuple[Tree, ...]

    @property
    def digest(self) -> str:
        """SHA-256 content hash of the features, scaler and trees."""
        tree_params = [
            values.astype(float).tolist()
            for tree in self.trees
            for values in astuple(tree)
        ]
        return hashlib.sha256(
            repr([astuple(self.scaler)[:3], tree_params]).encode()
        ).hexdigest()

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Features missing from ``df`` default to 0 and are logged as a warning."""
        return df.withColumn("score", self.score_column(df))

    def score_column(self, df: DataFrame) -> Column:
        """Return a column expression that scores each row of ``df``.

        The trees are evaluated in an Arrow UDF. As Spark SQL expressions, thousands of nodes would
        exceed the JVM's method size limit for compilation.
        """
        if missing_features := self.scaler.absent_from(df):
            log.warning(
                "model %s: absent features set to 0: %s",
                self.name,
                ", ".join(missing_features),
            )
        trees = self.trees
        num_features = len(self.scaler.features)

        @arrow_udf("double")
        def predict_batch(scaled_features: pa.Array) -> pa.Array:
            return pa.array(
                _sum_tree_predictions(
                    trees, _to_feature_major(scaled_features, num_features)
                )
            )

        return predict_batch(expr(self.scaler.vector(df)))

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree, using the ``ranker_trees`` schema."""
        rows = (
            (
                tree_id,
                self.name,
                [self.scaler.features[feature] for feature in tree.features],
                *(
                    values.tolist()
                    for values in (
                        tree.thresholds,
                        tree.gains,
                        tree.leaf_values,
                        tree.leaf_counts,
                    )
                ),
                tree.nodes.tolist(),
            )
            for tree_id, tree in enumerate(self.trees)
        )
        return create_small_dataframe(spark, rows, SCHEMAS["ranker_trees"])

    def write_tables(self, spark: SparkSession, model_dir: str) -> None:
        """Write the trees, scaler and ordered feature list to a new directory that :func:`read_rankers` can load."""
        tables = {
            "ranker_inputs": self.scaler.as_table(spark),
            "ranker_trees": self.tree_table(spark),
        }
        for name, table in tables.items():
            table.coalesce(1).write.parquet(table_path(model_dir, name))


def load_scaler(spark: SparkSession, model_dir: str) -> Scaler:
    """Load the scaler and ordered feature list shared by the rankers in ``model_dir``."""
    rows = sorted(
        _collect_artifact_rows(spark, model_dir, "ranker_inputs"),
        key=lambda row: (row.input_order, row.feature),
    )
    return Scaler(
        *([row[column] for row in rows] for column in ("feature", "center", "spread"))
    )


def read_rankers(spark: SparkSession, model_dir: str) -> list[Ranker]:
    """Load all rankers in ``model_dir``, sorted by name. Fails if the trees, scaler or feature list are missing."""
    scaler = load_scaler(spark, model_dir)
    tree_rows = _collect_artifact_rows(spark, model_dir, "ranker_trees")
    feature_indices = {feature: index for index, feature in enumerate(scaler.features)}
    if (
        unknown_features := {
            feature for row in tree_rows for feature in row.split_features
        }
        - feature_indices.keys()
    ):
        raise MissingInputError(
            f"the feature list in {model_dir} lacks {', '.join(sorted(unknown_features))}"
        )
    trees_by_model = defaultdict(list)
    for row in sorted(tree_rows, key=lambda row: (row.model_name, row.tree_id)):
        features = np.array(
            [feature_indices[feature] for feature in row.split_features], dtype=int
        )
        arrays = map(
            np.array,
            (row.thresholds, row.split_gains, row.leaf_values, row.leaf_counts),
        )
        nodes = np.array(row.split_nodes or range(len(features)), dtype=int)
        trees_by_model[row.model_name].append(Tree(nodes, features, *arrays))
    return [
        Ranker(name, scaler, tuple(trees)) for name, trees in trees_by_model.items()
    ]


def score_with_each(
    df: DataFrame, rankers: Sequence[Ranker], keep_columns: Sequence[str]
) -> DataFrame:
    """Score ``df``, returning one row per ranker and input row with ``model_name``, ``keep_columns`` and ``score``."""
    scores = {
        f"_score_{i}": ranker.score_column(df) for i, ranker in enumerate(rankers)
    }
    stack_args = ", ".join(
        f"{text(ranker.name)}, {column}"
        for ranker, column in zip(rankers, scores, strict=True)
    )
    stacked_df = df.withColumns(scores).selectExpr(
        *keep_columns, f"stack({len(rankers)}, {stack_args}) AS (model_name, score)"
    )
    return stacked_df.selectExpr("model_name", *keep_columns, "score")


def _collect_artifact_rows(
    spark: SparkSession, model_dir: str, table: str
) -> list[Row]:
    rows = collect_bounded(read_table(spark, model_dir, table), MAX_SAVED_ROWS, table)
    if not rows:
        raise MissingInputError(f"{table} in {model_dir} is empty")
    return rows


def _to_feature_major(scaled_features: pa.Array, num_features: int) -> np.ndarray:
    return np.ascontiguousarray(as_matrix(scaled_features, num_features).T)


def _sum_tree_predictions(
    trees: Sequence[Tree], feature_matrix: np.ndarray
) -> np.ndarray:
    return sum(
        (tree.predict(feature_matrix) for tree in trees),
        np.zeros(feature_matrix.shape[1]),
    )
