"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the last preserve
their input columns. Every stage accepts an empty table, and very long texts are evaluated without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.decontamination import flag_contaminated
from panelhouse.llm.documents import alias_input_columns, restore_input_columns
from panelhouse.llm.language import identify_languages, train_language_classifier
from panelhouse.llm.mixing import mix_sources
from panelhouse.llm.near_duplicates import drop_near_duplicates
from panelhouse.llm.queries import read_table
from panelhouse.llm.unit_dedup import remove_repeated_units
from panelhouse.scratch import new_scratch_path

# Text in an unknown script scores 0; text on the decision boundaries of both classifier steps scores about 0.25.
MIN_LANGUAGE_SCORE = 0.4


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `lang` labels and drop documents in no known language, including null and empty ones.

    A document's own label is not used when scoring it. If there are no labels, all documents are dropped.
    """
    scored_df = identify_languages(_pack_columns(docs), train_language_classifier(docs))
    return restore_input_columns(
        scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the earliest.

    Null and blank texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and passages, update `n_chars`, and drop documents left blank as a result.

    Null and empty texts have nothing to remove and are kept.
    """
    should_keep = (F.size("removed_spans") == 0) | F.col("kept_text").rlike(r"(?U)\S")
    cleaned_df = (
        remove_repeated_units(_pack_columns(docs))
        .filter(should_keep)
        .withColumn("text", F.col("kept_text"))
    )
    length_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return restore_input_columns(cleaned_df, docs, "text").withColumns(length_cols)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    flagged_df = flag_contaminated(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return restore_input_columns(flagged_df.filter(~F.col("is_contaminated")), docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A null source is treated as its own source. Null and empty texts are upsampled with the rest of their source.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("decontamination", drop_contaminated_documents),
    ("mixing", resample_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Alias the input columns so that an operator's output columns cannot overwrite them."""
    return alias_input_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
