"""Jobs that run the operators on a source directory containing the `documents`, `benchmark` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.capture_index import index_captures
from panelhouse.llm.decontamination import flag_contaminated
from panelhouse.llm.documents import sanitized_text
from panelhouse.llm.infilling import fill_in_middle, restore_text
from panelhouse.llm.language import identify_languages, train_language_classifier
from panelhouse.llm.mixing import mix_sources
from panelhouse.llm.near_duplicates import cluster_near_duplicates
from panelhouse.llm.pseudo_likelihood import score_documents, train_masked_model
from panelhouse.llm.simhash import add_simhash, fingerprint_to_hex, cluster_fingerprints
from panelhouse.llm.spans import total_length
from panelhouse.llm.spelling import group_variants, extract_words
from panelhouse.llm.suffix_dedup import remove_repeated_bytes
from panelhouse.llm.unit_dedup import remove_repeated_units
from panelhouse.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from panelhouse.llm.warc import read_archives, write_archives
from panelhouse.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and report per-document statistics."""
    deduped = remove_repeated_bytes(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines and passages, returning each document's remaining text and removed spans."""
    deduped = remove_repeated_units(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        F.length(sanitized_text()).cast("bigint").alias("n_chars"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        "removed_spans",
        "kept_text",
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers and names."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    flagged = flag_contaminated(docs, read_table(spark, source_dir, "benchmark"))
    return flagged.select(
        "doc_id", "is_contaminated", "n_leaks", "leak_kind", "leak_start", "leak_end"
    )


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster each document with its exact and near duplicates."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).select("doc_id", "class_id", "is_duplicate")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    classifier = train_language_classifier(docs.filter(~F.col("held_out")))
    return identify_languages(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_documents(docs, train_masked_model(docs)).drop("text")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the quality of pages with the same template."""
    verdicts = filter_urls(
        read_table(spark, source_dir, "pages"), URL_RULES, lacks_prose(F.col("html"))
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def archived_captures(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives (in the shared scratch directory by default), then read back and index them."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), archive_dir)
    return index_captures(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3 per edge)."""
    hashed = add_simhash(read_table(spark, source_dir, "documents")).select(
        "doc_id", "fingerprint"
    )
    return cluster_fingerprints(hashed).withColumn(
        "fingerprint", fingerprint_to_hex("fingerprint")
    )


def infilling_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document's fill-in-the-middle example, with digests of the output and the restored text."""
    examples = fill_in_middle(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the words in the corpus, mapping rare spelling variants to their canonical form."""
    return group_variants(extract_words(read_table(spark, source_dir, "documents")))


def lacks_prose(html: Column) -> Column:
    """Flag low-quality pages, in which no paragraph starts with eight plain words. Returns null for null HTML."""
    return ~html.cast("string").rlike(
        r"(?i)<p(\s[^<>]*)?>\s*(<\w+>)?(\p{L}+[.,;:]?\s+){8}"
    )
