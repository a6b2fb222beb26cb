"""Jobs for factor standardisation, screening, dimensionality reduction and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.numbers import sample_stddev
from factorloom.functions.sql import literal
from factorloom.models.clustering import kmeans, ward_hierarchy
from factorloom.models.components import fit_projection, principal_components
from factorloom.models.preparation import fit_scaling
from factorloom.operators.covariance import pairwise_correlations
from factorloom.operators.cross_section import (
    factor_premia,
    neutralise,
    rank_correlations,
    rank_exposures,
    standardise,
)
from factorloom.operators.exposures import exposure_autocorrelations
from factorloom.operators.gaps import impute_missing_values
from factorloom.operators.outliers import DEFAULT_RULE
from factorloom.operators.panel import (
    get_latest_rows,
    equal_width_period_index,
    history_profiles,
)
from factorloom.operators.splits import YearSplit
from factorloom.plans.defaults import TEST_START_YEAR
from factorloom.roles import DEFAULT_TARGET, FACTORS, HORIZON_TARGETS, TARGETS
from factorloom.runtime import checkpoint, output_folder
from factorloom.sources.storage import publish_model, save_table, create_small_dataframe
from factorloom.sources.tables import read_table


def cross_section_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each factor at five MADs per date, then compute z-scores so that values are comparable over time."""
    panel = read_table(spark, data_dir, "factor_panel").select(
        "row_id", "trade_date", *FACTORS
    )
    return standardise(panel, FACTORS, "trade_date").drop("trade_date")


def industry_size_neutralise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neutralise each factor against industry and company size within each date."""
    factors = [name for name in FACTORS if name != "market_value"]
    panel = read_table(spark, data_dir, "factor_panel")
    return neutralise(panel, factors, "trade_date", "industry", "market_value").select(
        "row_id", *factors
    )


def factor_rank_ic(
    spark: SparkSession, data_dir: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Compute the mean and standard deviation of each factor's per-date rank IC against the forward return."""
    panel = get_latest_rows(
        read_table(spark, data_dir, "factor_panel"), [target, *FACTORS]
    )
    all_factors = create_small_dataframe(
        spark, [(name, None) for name in FACTORS], "factor string, ic double"
    )
    return (
        rank_correlations(panel, FACTORS, target, "trade_date")
        .select("factor", "ic")
        .unionByName(all_factors)
        .groupBy("factor")
        .agg(
            F.count("ic").alias("n_dates"),
            F.avg("ic").alias("mean_ic"),
            F.stddev_samp("ic").alias("std_ic"),
        )
    )


def factor_ic_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure signal decay by computing each factor's mean rank IC at each return horizon."""
    panel = get_latest_rows(
        read_table(spark, data_dir, "factor_panel"), [*TARGETS, *FACTORS]
    )
    returns = panel.unpivot(["trade_date", *FACTORS], list(TARGETS), "target", "ret")
    cross_sections = returns.withColumn("section", F.struct("trade_date", "target"))
    correlations = rank_correlations(cross_sections, FACTORS, "ret", "section").select(
        "factor", "section.target", "ic"
    )
    all_factors = create_small_dataframe(
        spark, [(name,) for name in FACTORS], "factor string"
    )
    ic_by_horizon = {
        name.lower(): F.when(F.col("target") == target, F.col("ic"))
        for name, target in HORIZON_TARGETS.items()
    }
    counts = [
        F.count(ic).alias(f"n_dates_{horizon}") for horizon, ic in ic_by_horizon.items()
    ]
    means = [
        F.avg(ic).alias(f"mean_ic_{horizon}") for horizon, ic in ic_by_horizon.items()
    ]
    return (
        correlations.unionByName(all_factors, allowMissingColumns=True)
        .groupBy("factor")
        .agg(*counts, *means)
    )


def factor_rank_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's month-over-month rank autocorrelation, an indicator of portfolio turnover.

    Ranks are scaled to a unit range, and missing values are assigned the middle rank.
    """
    panel = get_latest_rows(read_table(spark, data_dir, "factor_panel"), FACTORS)
    exposures = rank_exposures(panel, FACTORS, "trade_date")
    return (
        exposure_autocorrelations(exposures, FACTORS, "trade_date", "instrument")
        .groupBy("factor")
        .agg(
            F.count("autocorrelation").alias("n_dates"),
            F.avg("autocorrelation").alias("mean_autocorrelation"),
            F.min("autocorrelation").alias("min_autocorrelation"),
            F.avg("change").alias("mean_rank_change"),
        )
    )


def factor_gap_fill(
    spark: SparkSession, data_dir: str, *, months: int = 3
) -> DataFrame:
    """Forward-fill missing factors from each stock's recent history, falling back to industry, then market values."""
    panel = get_latest_rows(
        read_table(spark, data_dir, "factor_panel"), ["industry", *FACTORS]
    )
    count_columns = ["n_carried", "n_from_industry", "n_from_market"]
    return impute_missing_values(panel, FACTORS, months).select(
        "trade_date", "instrument", *count_columns, *FACTORS
    )


def factor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant factors, using rows where both values are finite."""
    return pairwise_correlations(read_table(spark, data_dir, "factor_panel"), FACTORS)


def cross_section_factor_premia(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    penalty: float = 0.1,
) -> DataFrame:
    """Estimate each factor's premium (return per standard deviation) on each date, controlling for the others."""
    return _estimate_factor_premia(spark, data_dir, target, penalty).drop("varies")


def factor_premia_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    penalty: float = 0.1,
) -> DataFrame:
    """Test whether each factor's mean premium across dates differs from 0 (Fama and MacBeth, 1973).

    Includes only dates on which the factor has at least two distinct finite values.
    """
    return (
        _estimate_factor_premia(spark, data_dir, target, penalty)
        .withColumn("premium", F.when(F.col("varies"), F.col("premium")))
        .groupBy("factor")
        .agg(
            F.count("premium").alias("n_dates"),
            F.avg("premium").alias("mean_premium"),
            (sample_stddev("premium") / F.sqrt(F.count("premium"))).alias("std_error"),
        )
        .withColumn("t_statistic", F.try_divide("mean_premium", "std_error"))
    )


def factor_pca_components(
    spark: SparkSession, data_dir: str, *, components: int = 6
) -> DataFrame:
    """Compute the leading principal components of the clipped, standardised factors."""
    panel = read_table(spark, data_dir, "factor_panel")
    fitted_components = principal_components(
        panel, fit_scaling(panel, FACTORS, DEFAULT_RULE), components
    )
    rows = [
        (component_id, factor, loading, component.eigenvalue, component.explained_share)
        for component_id, component in enumerate(fitted_components, 1)
        for factor, loading in zip(FACTORS, component.loadings, strict=True)
    ]
    schema = "component int, factor string, loading double, eigenvalue double, explained_share double"
    return create_small_dataframe(spark, rows, schema)


def factor_pca_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    components: int = 3,
) -> DataFrame:
    """Project every panel row onto principal components fitted on the training years.

    Saves the ``projection`` model, which can transform new rows without refitting.
    """
    panel = read_table(spark, data_dir, "factor_panel")
    train = panel.where(YearSplit(test_start_year).contains("trade_date", "train"))
    projection = fit_projection(
        train, fit_scaling(train, FACTORS, DEFAULT_RULE), components
    )
    projection = publish_model(
        spark, projection, output_folder(spark, output_dir), "projection"
    )
    return projection.transform(panel.select("row_id", *FACTORS)).drop(*FACTORS)


def instrument_cluster_hierarchy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    leaves: int = 16,
    periods: int = 6,
) -> DataFrame:
    """Cluster stocks into a binary hierarchy by the similarity of their factor histories.

    A stock's features are its per-date z-scores averaged over each of ``periods`` equal-width time buckets.
    Missing buckets are imputed with the stock's overall mean. K-means forms up to ``leaves`` clusters, which are
    merged using Ward linkage. ``path`` encodes the branches from the root, so stocks with a common prefix belong
    to the same subtree. Writes the nodes to the ``tree`` table.
    """
    panel = checkpoint(
        get_latest_rows(read_table(spark, data_dir, "factor_panel"), FACTORS)
    )
    period_index = equal_width_period_index(panel, "trade_date", periods)
    profiles = history_profiles(
        standardise(panel, FACTORS, "trade_date"), FACTORS, period_index, periods
    )
    clustering = kmeans(
        profiles, profiles.drop("instrument", "n_dates").columns, [leaves]
    )[leaves]
    tree = ward_hierarchy(clustering.clusters)
    nodes = [(node.path, node.size, node.merge_cost, node.cluster_id) for node in tree]
    schema = "path string, n_instruments bigint, merge_cost double, cluster_id int"
    save_table(
        create_small_dataframe(spark, nodes, schema),
        output_folder(spark, output_dir),
        "tree",
    )
    path_by_cluster = {node.cluster_id: node.path for node in tree}
    path = F.expr(
        literal([path_by_cluster.get(cluster_id, "") for cluster_id in range(leaves)])
    )[F.col("cluster_id")]
    return clustering.with_distances().select(
        "instrument",
        "n_dates",
        "cluster_id",
        path.alias("path"),
        F.length(path).alias("depth"),
        "sq_distance",
    )


def _estimate_factor_premia(
    spark: SparkSession, data_dir: str, target: str, penalty: float
) -> DataFrame:
    panel = get_latest_rows(
        read_table(spark, data_dir, "factor_panel"), [target, *FACTORS]
    )
    return factor_premia(panel, FACTORS, target, "trade_date", penalty)
