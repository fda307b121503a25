"""Feature engineering for the clustering model: the denormalized ML extract and eight features per country."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.concurrency import run_concurrently
from panelhouse.errors import MissingInputError
from panelhouse.functions.continents import is_continent, spanish_name
from panelhouse.functions.numbers import finite_or_null, is_finite
from panelhouse.operators.joins import join_lookup, repartition_by_key
from panelhouse.operators.points import Points
from panelhouse.operators.scaling import Scaler
from panelhouse.plans.steps import StepResult, step
from panelhouse.scratch import checkpoint
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.warehouse import Warehouse

MODEL_YEARS = (2017, 2021)
MODEL_INPUTS = ("indicator_facts", "dim_country", "dim_indicator")

# Maps each feature, in model order, to its source indicator code (None for derived ratios).
FEATURE_SOURCES = {
    "gdp_pc": "GDP.PC",
    "infl_deflator": "INFL.DEFLATOR",
    "infl_consumer": "INFL.CONSUMER",
    "life_total": "LIFE.TOTAL",
    "pop_growth": "POP.GROWTH",
    "senior_ratio": None,
    "urban_ratio": None,
    "urban_growth": "URBAN.GROWTH",
}
FEATURES = tuple(FEATURE_SOURCES)
REPORTED_FEATURES = {feature: code for feature, code in FEATURE_SOURCES.items() if code}

POPULATION_INDICATORS = {
    "pop_total": "POP.TOTAL",
    "pop_senior": "POP.SENIOR",
    "pop_urban": "POP.URBAN",
}
# Maps each ratio to its numerator column. The denominator is always the total population.
POPULATION_SHARES = {"senior_ratio": "pop_senior", "urban_ratio": "pop_urban"}

EXTRACT_FILE = "ml_extract"


def export_ml_extract(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the facts with country, Spanish continent and indicator names to a semicolon-delimited file.

    Returns the data read back from the file. An empty extract raises an error and leaves any existing file intact.
    """
    return write_ml_extract.using(compress=False).run(
        Warehouse(spark, source_dir, warehouse_dir)
    )


def population_ratios(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the senior and urban population ratios for each country and year.

    A ratio is null if its numerator or the total population is null, or if the total is 0.
    """
    facts = _valid_indicator_values(Warehouse(spark, source_dir, warehouse_dir))
    population = facts.filter(
        F.col("indicator_code").isin(*POPULATION_INDICATORS.values())
    )
    return _with_population_shares(
        _mean_per_country_year(population, POPULATION_INDICATORS)
    )


def country_features(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    gaps_as_zero: bool = True
) -> DataFrame:
    """Build each country's eight features as means over the model years, and write the yearly values.

    The model imputes missing values with 0, which biases the means toward zero. Set `gaps_as_zero=False`
    to average only the reported years.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    yearly = checkpoint(_filter_model_years(yearly_features(warehouse, gaps_as_zero)))
    warehouse.file("yearly_features").write(yearly)
    return _mean_per_country(yearly)


def standardized_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Standardize the features to zero mean and unit variance, and write both the raw and scaled values."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    model_input = ModelInput(warehouse)
    outputs = {"features": model_input.raw, "scaled_features": model_input.points.rows}
    run_concurrently(
        spark, lambda name: warehouse.file(name).write(outputs[name]), outputs
    )
    return model_input.points.rows


class ModelInput:
    """Holds the `raw` country features, the `scaler` fitted on them and the standardized `points`."""

    def __init__(self, warehouse: Warehouse) -> None:
        features = _mean_per_country(_filter_model_years(yearly_features(warehouse)))
        self.scaler, self.raw = Scaler.fit(features, FEATURES)
        scaled = self.scaler.transform(self.raw.select("country_id", *FEATURES))
        self.points = Points(scaled, "country_id", FEATURES)


def yearly_features(warehouse: Warehouse, gaps_as_zero: bool = True) -> DataFrame:
    """Return features for each country in `dim_country` and each year it has a value for any known indicator."""
    values = _mean_per_country_year(
        _valid_indicator_values(warehouse), REPORTED_FEATURES | POPULATION_INDICATORS
    )
    features = (
        _with_population_shares(values)
        .join(_countries_with_continent(warehouse), "country_id")
        .select("country_id", "continent_no", "obs_year", *FEATURES)
    )
    return features.fillna(0.0, subset=FEATURES) if gaps_as_zero else features


def facts_with_names(warehouse: Warehouse) -> DataFrame:
    """Inner join the facts to the country and indicator dimensions, replacing ids with names."""
    countries = _countries_with_continent(warehouse).select(
        "country_id",
        "country_name",
        spanish_name(F.col("continent_no")).alias("continent"),
    )
    return join_lookup(_indicator_facts(warehouse), countries, ["country_id"]).select(
        "country_name",
        "continent",
        "obs_year",
        finite_or_null("obs_value").alias("obs_value"),
        F.col("description").alias("indicator_name"),
    )


@step("export_extract", reads=MODEL_INPUTS)
def write_ml_extract(warehouse: Warehouse, compress: bool = True) -> StepResult:
    fact_country_ids = _indicator_facts(warehouse).select("country_id").distinct()
    if fact_country_ids.join(
        _countries_with_continent(warehouse), "country_id"
    ).isEmpty():
        raise MissingInputError(
            "There are no facts of stored countries and indicators to export."
        )
    extract = facts_with_names(warehouse)
    file = warehouse.file(EXTRACT_FILE)
    n_rows = file.write(extract, compress)
    return StepResult(file.read(extract.schema), RowCounts(n_rows))


def _countries_with_continent(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("dim_country").filter(is_continent(F.col("continent_no")))


def _indicator_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.look_up(
        warehouse.read("indicator_facts"), "dim_indicator", "indicator_id"
    )


def _valid_indicator_values(warehouse: Warehouse) -> DataFrame:
    return _indicator_facts(warehouse).filter(
        F.col("obs_year").isNotNull() & is_finite("obs_value")
    )


def _mean_per_country_year(
    facts: DataFrame, codes_by_column: Mapping[str, str]
) -> DataFrame:
    code_col = F.col("indicator_code")
    value_col = F.col("obs_value")
    means = (
        F.avg(F.when(code_col == code, value_col)).alias(name)
        for name, code in codes_by_column.items()
    )
    partitioned = repartition_by_key(
        facts.select("country_id", "obs_year", code_col, value_col), "country_id"
    )
    return partitioned.groupBy("country_id", "obs_year").agg(*means)


def _with_population_shares(df: DataFrame) -> DataFrame:
    ratios = {
        name: F.try_divide(numerator, "pop_total")
        for name, numerator in POPULATION_SHARES.items()
    }
    return df.withColumns(ratios)


def _filter_model_years(yearly: DataFrame) -> DataFrame:
    return yearly.filter(F.col("obs_year").between(*MODEL_YEARS))


def _mean_per_country(yearly: DataFrame) -> DataFrame:
    means = (F.avg(feature).alias(feature) for feature in FEATURES)
    return yearly.groupBy("country_id", "continent_no").agg(
        F.count("*").alias("n_years"), *means
    )
