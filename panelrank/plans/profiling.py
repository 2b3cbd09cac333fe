"""Jobs that profile the raw price bars and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.scalars import quoted, text
from panelrank.operators import distributions, profiling
from panelrank.operators.cleaning import dedup_panel, filter_labelled
from panelrank.operators.columns import LABEL, numeric_columns, require_columns
from panelrank.operators.quantiles import approximate_quantiles
from panelrank.plans.features import KEY_COLUMNS
from panelrank.runtime import checkpoint_frame
from panelrank.sources.bars import IS_COMPLETE
from panelrank.sources.tables import read_features, read_table

QUARTILES_AND_DECILES = (10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each feature and the label."""
    panel = _load_panel(spark, data_dir)
    return profiling.describe(panel, numeric_columns(panel))


def approximate_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and deciles of each feature and the label in one pass, with bounded rank error."""
    panel = dedup_panel(read_features(spark, data_dir))
    return approximate_quantiles(panel, numeric_columns(panel), QUARTILES_AND_DECILES)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, infinite and valid values in each column of the raw bar and feature tables."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        return profiling.cell_profile(df).selectExpr(
            f"{text(table_name)} AS table_name", "*"
        )

    bars_profile = profile_table(
        "price_bars", read_table(spark, data_dir, "price_bars")
    )
    return bars_profile.unionByName(
        profile_table("feature_rows", read_features(spark, data_dir))
    )


def panel_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and complete bars per ticker and per date."""
    return profiling.group_sizes(read_table(spark, data_dir, "price_bars"), IS_COMPLETE)


def box_plot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for beta, the label and the key features."""
    return profiling.box_statistics(
        _load_panel(spark, data_dir, "beta", *KEY_COLUMNS), ["beta", *KEY_COLUMNS]
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the label and key features, with 50 equal-width bins each."""
    return distributions.compute_histograms(
        _load_panel(spark, data_dir, *KEY_COLUMNS), KEY_COLUMNS
    )


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the label and key features at 200 points each."""
    return distributions.estimate_kernel_densities(
        _load_panel(spark, data_dir, *KEY_COLUMNS), KEY_COLUMNS
    )


def return_by_beta_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of forward return against beta on a 50 by 50 grid."""
    return distributions.compute_scatter_grid(
        _load_panel(spark, data_dir, "beta", LABEL), "beta", LABEL
    )


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on the label and key features, without sampling."""
    return distributions.shapiro_wilk(
        dedup_panel(read_features(spark, data_dir)), KEY_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the features and the label, using pairwise-complete observations."""
    panel = dedup_panel(read_features(spark, data_dir))
    return profiling.correlations(panel, numeric_columns(panel))


def monthly_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seasonality as the mean forward return by month of year, with a 95% confidence interval."""
    return profiling.mean_label_by_month(
        dedup_panel(filter_labelled(read_features(spark, data_dir)))
    )


def _load_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``columns`` (default: all numeric) of the deduplicated panel, checkpointed for multi-pass statistics."""
    panel = dedup_panel(
        require_columns(read_features(spark, data_dir), columns, "the feature table")
    )
    return checkpoint_frame(
        panel.select(*map(quoted, columns or numeric_columns(panel)))
    )
