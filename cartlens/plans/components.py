"""Principal component analysis (PCA) of the log's numeric columns and encoded features."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import hour_of_day
from cartlens.models.components import CorrelationStudy
from cartlens.models.encoded_components import EncodedComponents
from cartlens.operators.encoding import Encoder, select_labelled_events
from cartlens.schema import LOG_TYPES, STUDY_COLUMNS
from cartlens.sources.tables import read_table
from cartlens.workspace import create_small_dataframe

N_COMPONENTS = 20

# Columns are selected by name, or by index into the log columns with the hour of day appended.
ColumnSelection = Sequence[int | str]
COLUMN_SELECTIONS = {
    "by_position": (2, 3, 6, 9),
    "by_name": ("price", "user_id", "hour", "product_id", "category_id"),
}


def _fit_correlation_study(
    spark: SparkSession, data_dir: str, columns: ColumnSelection
) -> tuple[DataFrame, CorrelationStudy]:
    types = LOG_TYPES | {"hour": "bigint"}
    names = [
        list(types)[column] if isinstance(column, int) else column for column in columns
    ]
    if (
        not names
        or len(set(names)) < len(names)
        or any(types.get(name) not in ("bigint", "double") for name in names)
    ):
        raise ValueError(f"A study needs distinct numeric columns, not {names}.")
    events = read_table(spark, data_dir, "shop_events").withColumn(
        "hour", hour_of_day("event_time")
    )
    return events.select("event_no", *names), CorrelationStudy.fit(events, names)


def kmo_adequacy(
    spark: SparkSession, data_dir: str, columns: ColumnSelection = STUDY_COLUMNS
) -> DataFrame:
    """Compute the Kaiser-Meyer-Olkin (KMO) sampling adequacy for factor analysis, per variable and overall."""
    _, study = _fit_correlation_study(spark, data_dir, columns)
    rows = [(variable, study.n_rows, kmo) for variable, kmo in study.adequacy().items()]
    return create_small_dataframe(
        spark, rows, "variable string, n_events bigint, kmo double"
    )


def analyse_components(
    spark: SparkSession, data_dir: str, columns: ColumnSelection = STUDY_COLUMNS
) -> DataFrame:
    """Compute the PCA loadings, explained variance and overall KMO score of the standardised numeric columns."""
    _, study = _fit_correlation_study(spark, data_dir, columns)
    variances, loadings = study.components()
    variance_ratios = variances / len(columns)
    kmo = study.adequacy()["overall"]
    rows = [
        (
            f"PC{index + 1}",
            variable,
            loading,
            variance_ratios[index],
            variance_ratios[: index + 1].sum(),
            kmo,
        )
        for index, component in enumerate(loadings)
        for variable, loading in zip(study.scalers, component)
    ]
    metric_cols = ("loading", "variance_ratio", "cumulative_ratio", "kmo")
    schema = "component string, variable string, " + ", ".join(
        f"{name} double" for name in metric_cols
    )
    return create_small_dataframe(spark, rows, schema)


def analyse_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, ColumnSelection] = COLUMN_SELECTIONS,
) -> DataFrame:
    """Run PCA on several column selections, each specified by index or by name."""
    results = {
        name: analyse_components(spark, data_dir, columns)
        for name, columns in selections.items()
    }
    return reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias("study"), "*") for name, df in results.items()],
    )


def pca_project_events(
    spark: SparkSession, data_dir: str, columns: ColumnSelection = STUDY_COLUMNS
) -> DataFrame:
    """Project each event onto the principal components of the numeric columns."""
    events, study = _fit_correlation_study(spark, data_dir, columns)
    return study.project(events).drop(*study.scalers)


def pca_of_encoded_features(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Compute the variance explained by the leading principal components of the one-hot feature matrix."""
    events = select_labelled_events(read_table(spark, data_dir, "shop_events"))
    encoder = Encoder.fit(events)
    return EncodedComponents.fit(
        encoder.encode(events), encoder.vocabulary.count(), n_components
    ).explained_variance()
