"""Run the end-to-end spreadsheet pipeline and query its time series for charts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.concurrency import run_concurrently
from panelhouse.operators.joins import (
    join_lookup,
    repartition_by_key,
    prefilter,
    get_partition_count,
)
from panelhouse.plans.sheets.merged import (
    correlate_with_life_expectancy,
    join_prepared_files,
    write_merged_records,
)
from panelhouse.plans.sheets.prepared import (
    ALL_RECIPES,
    COUNTRY_YEAR_KEYS,
    ECONOMY_AND_POPULATION,
    LIFE,
    catalog_continents,
    build_country_year_table,
    get_measure_columns,
    write_prepared_files,
)
from panelhouse.plans.sheets.records import SHEET_SERIES_KEYS, read_country_rows
from panelhouse.plans.sheets.topics import (
    correlate_topics,
    topic_records,
    write_stacked_topics,
)
from panelhouse.scratch import checkpoint
from panelhouse.sources.schemas import SHEET_YEARS
from panelhouse.sources.warehouse import Warehouse


def spreadsheet_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Prepare, merge, stack and correlate all spreadsheets, and summarize each measure in the output files.

    Each step reads the previous step's output, and a failure stops its downstream steps. Rerunning overwrites
    the files.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    prepared_dfs, topic_dfs = run_concurrently(
        spark,
        lambda task: task(warehouse),
        (_write_prepared_datasets, _write_topic_datasets),
    )
    dataset_dfs = (
        df.withColumn("dataset", F.lit(name))
        for name, df in (prepared_dfs | topic_dfs).items()
    )
    value = F.col("obs_value")
    year_with_value = F.when(value.isNotNull(), F.col("obs_year"))
    return (
        reduce(DataFrame.unionByName, dataset_dfs)
        .groupBy("dataset", "measure")
        .agg(
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.count_distinct(F.when(value.isNotNull(), F.col("country_code"))).alias(
                "n_countries"
            ),
            F.min(year_with_value).alias("first_year"),
            F.max(year_with_value).alias("last_year"),
            F.avg(value).alias("mean_value"),
        )
    )


def sheet_chart_series(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    country_code: str | None = None,
    continent: str | None = None,
    series_code: str | None = None,
) -> DataFrame:
    """Return the imputed topic series and the prepared series for line charts, each sorted by ascending year.

    Optionally filters by country, continent and series. Duplicate series are averaged.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    continents_df = catalog_continents(warehouse)

    def filter_countries(df: DataFrame) -> DataFrame:
        df = _filter_by_values(df, country_code=country_code)
        if continent is None:
            return df
        return prefilter(
            df, _filter_by_values(continents_df, continent=continent).drop("continent")
        )

    def filter_and_repartition(df: DataFrame) -> DataFrame:
        return repartition_by_key(
            filter_countries(df), "country_code", fan_out=len(SHEET_YEARS)
        )

    n_cells = _filter_by_values(
        read_country_rows(warehouse), country_code=country_code
    ).count() * len(SHEET_YEARS)
    imputed_df = topic_records(
        warehouse,
        lambda df: _filter_by_values(filter_countries(df), series_code=series_code),
    )
    topics_df = imputed_df.groupBy(*SHEET_SERIES_KEYS, "obs_year").agg(
        F.avg("obs_value").alias("obs_value")
    )
    prepared_df = _unpivot_prepared(
        build_country_year_table(warehouse, ALL_RECIPES, filter_and_repartition)
    )
    points_df = topics_df.withColumn("source", F.lit("topic")).unionByName(
        prepared_df.withColumn("source", F.lit("prepared"))
    )
    joined_df = join_lookup(
        _filter_by_values(points_df, series_code=series_code),
        continents_df,
        ["country_code"],
        "left",
    )
    return (
        _filter_by_values(joined_df, continent=continent)
        .select("source", *SHEET_SERIES_KEYS, "obs_year", "continent", "obs_value")
        .repartition(get_partition_count(spark, n_cells), "source", *SHEET_SERIES_KEYS)
        .sortWithinPartitions("source", *SHEET_SERIES_KEYS, "obs_year")
    )


def _write_prepared_datasets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the prepared and merged datasets, and return each one read back in long format, keyed by name."""
    write_prepared_files(warehouse, ALL_RECIPES)
    economy_population_df = checkpoint(
        join_prepared_files(warehouse, ECONOMY_AND_POPULATION)
    )
    with_life_df = economy_population_df.join(
        join_prepared_files(warehouse, [LIFE]), list(COUNTRY_YEAR_KEYS)
    )
    merged_df = warehouse.file("merged").round_trip(with_life_df)
    warehouse.file("life_correlations").write(correlate_with_life_expectancy(merged_df))
    prepared_tables = {
        recipe.sheet: (recipe.file(warehouse).read(recipe.schema), [recipe])
        for recipe in ALL_RECIPES
    }
    unpivoted_dfs = {
        name: df.unpivot(
            list(COUNTRY_YEAR_KEYS),
            get_measure_columns(recipes),
            "measure",
            "obs_value",
        )
        for name, (df, recipes) in (
            prepared_tables | {"merged": (merged_df, ALL_RECIPES)}
        ).items()
    }
    return unpivoted_dfs | {
        "merged_records": write_merged_records(warehouse, economy_population_df)
    }


def _write_topic_datasets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the stacked topics and their correlations, and return the topic records read back from the file."""
    topics_df = write_stacked_topics(warehouse)
    means_df = topics_df.groupBy(*SHEET_SERIES_KEYS).agg(
        F.avg("obs_value").alias("mean_value")
    )
    warehouse.file("topic_correlations").write(correlate_topics(means_df))
    return {
        "topics": topics_df.select(
            *COUNTRY_YEAR_KEYS, F.col("series_code").alias("measure"), "obs_value"
        )
    }


def _unpivot_prepared(df: DataFrame) -> DataFrame:
    """Unpivot to one row per country-year and measure, skipping sheets with no data for that country-year."""
    measure_structs = (
        F.struct(
            F.lit(recipe.sheet).alias("sheet_name"),
            F.lit(code).alias("series_code"),
            F.col(measure).alias("obs_value"),
            recipe.has_value().alias("is_in_table"),
        )
        for recipe in ALL_RECIPES
        for measure, code in recipe.measures.items()
    )
    return (
        df.select(*COUNTRY_YEAR_KEYS, F.inline(F.array(*measure_structs)))
        .filter("is_in_table")
        .drop("is_in_table")
    )


def _filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, ignoring filters whose value is None."""
    return reduce(
        DataFrame.where,
        (F.col(name) == value for name, value in filters.items() if value is not None),
        df,
    )
