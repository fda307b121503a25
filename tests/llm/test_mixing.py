"""Tests for source mixing by Poisson resampling."""

from itertools import count
from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from panelhouse.llm.mixing import poisson_lower_bound_pmf, mix_sources, poisson_quantile
from tests.comparison import assert_rows_equal, assert_tables_equal


@pytest.fixture
def docs(spark):
    """Return documents from sources of 160,000, 40,000 and 10,000 characters. The smallest source is null."""
    source = F.when(F.col("id") < 16_000, "web").when(F.col("id") < 18_000, "books")
    text = F.repeat(F.lit("x"), F.when(source == "books", 20).otherwise(10))
    return spark.range(19_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def count_chars_by_source(mixture):
    return dict(mixture.groupBy("source").agg(F.sum(F.length("text"))).collect())


def test_poisson_quantile_inverts_cdf_for_extreme_means(frame):
    def reference_quantile(probability, mean):
        for k in count():
            probability -= exp(k * log(mean) - mean - lgamma(k + 1))
            if probability < 0:
                return k

    cases = [
        (probability, mean)
        for probability in (1e-6, 0.3, 0.5, 0.95, 0.999999)
        for mean in (1e-9, 0.4, 1.0, 17.5, 5000.0)
    ]
    mean = F.col("mean")
    quantile = poisson_quantile(F.col("share"), mean, poisson_lower_bound_pmf(mean))
    actual = frame("share double, mean double", cases).select("*", quantile)
    assert_rows_equal(actual, [(*case, reference_quantile(*case)) for case in cases])


def test_mixture_matches_weights_and_drops_unlisted_sources(docs):
    mixture = mix_sources(docs, {"books": 1, None: 3, "absent": 9}, epochs=2)
    assert count_chars_by_source(mixture) == pytest.approx(
        {"books": 105_000, None: 315_000}, rel=0.04
    )


def test_default_weights_are_proportional_to_square_root_of_source_size(
    docs, as_if_large
):
    assert count_chars_by_source(mix_sources(docs)) == pytest.approx(
        {"web": 120_000, "books": 60_000, None: 30_000}, rel=0.05
    )


def test_output_is_shuffled_by_seed_and_independent_of_partitioning(docs, capsys):
    mixture = mix_sources(docs)
    rows = mixture.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len({row.source for row in rows[:100]}) == 3
    assert_tables_equal(mixture, mix_sources(docs.repartition(5)))
    assert mix_sources(docs, seed=1).first() != rows[0]
    mixture.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_copies_of_heavily_upsampled_document_are_numbered_consecutively(frame):
    mixture = mix_sources(
        frame("doc_id bigint, text string, source string", [(1, "x", "a")]), epochs=3000
    )
    rows = mixture.collect()
    assert (
        sorted(row.copy_no for row in rows) == list(range(1, rows[0].n_copies + 1))
        and 2800 < len(rows) < 3200
    )


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})


def test_rows_with_duplicate_ids_are_ordered_deterministically(frame):
    rows = [(7, "a", "web", 1), (7, "a", "web", 2), (7, "b", "web", 0)]
    for input_rows in (rows, rows[::-1]):
        mixture = mix_sources(
            frame("doc_id bigint, text string, source string, n int", input_rows),
            epochs=9,
        ).collect()
        assert [row[:4] for row in mixture] == rows * mixture[0].n_copies
