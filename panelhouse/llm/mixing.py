"""Resample sources to target weights with Poisson sampling, using only built-in DataFrame functions."""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.text import map_lookup
from panelhouse.llm.documents import (
    doc_rank,
    alias_input_columns,
    restore_input_columns,
    sanitized_text,
)
from panelhouse.operators.joins import (
    join_by_size,
    get_partition_count,
    estimate_size_bytes,
)
from panelhouse.scratch import checkpoint, run_with_metrics

# Maximum number of copies of one document generated per task.
COPIES_PER_TASK = 64
# Beyond this many standard deviations from the mean, the tail probability is below double precision.
TAIL_DEVIATIONS = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that each `source` reaches its target weight, then shuffle the result.

    A source's target weight is its entry in `weights` (0 if missing) or, without `weights`, its size raised to
    `exponent`. Weights are normalized to sum to 1 over non-empty sources. Size is measured in characters unless a
    `size` expression is given, and the expected output size is `epochs` times the input size.

    Each document's copy count is Poisson distributed with its source's `repetition_rate` as the mean. The count
    depends only on that rate, the id and `seed`, so task retries are deterministic. Returns one row per copy,
    ordered by `shuffle_key`, with `target_weight`, `repetition_rate`, `n_copies` and a 1-based `copy_no`.

    A null source is treated as a regular source. Null and empty texts have size 0 but are sampled at their source's
    rate; a source containing only such texts is dropped. Rows with the same id get the same random draw, and their
    copies are adjacent, ordered by their values cast to string. Long texts are never split, and empty input
    produces empty output.
    """
    if not all(
        isfinite(number) and number >= 0
        for number in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    rates = compute_repetition_rates(
        docs,
        weights,
        exponent,
        epochs,
        F.length(sanitized_text()) if size is None else size,
    )
    rates, metrics = run_with_metrics(
        checkpoint,
        rates,
        n_bytes=estimate_size_bytes(rates),
        highest=F.max("repetition_rate"),
    )

    df = alias_input_columns(docs, doc_rank=doc_rank(), source_key=_source_key())
    df = join_by_size(df, rates, ["source_key"], metrics["n_bytes"])
    uniform_draw = _hash_to_unit_interval(F.xxhash64("doc_rank", F.lit(seed)))
    df = df.withColumn(
        "n_copies",
        poisson_quantile(uniform_draw, F.col("repetition_rate"), F.col("least_mass")),
    )
    copies = _explode_copies(df, is_heavy=(metrics["highest"] or 0) > COPIES_PER_TASK)
    copies = copies.withColumn(
        "shuffle_key",
        _hash_to_unit_interval(F.xxhash64("doc_rank", F.lit(seed), "copy_no")),
    )

    # The keys are uniform, so range partition them directly and avoid the sampling scan of a global sort.
    n_partitions = get_partition_count(docs.sparkSession)
    shuffled = copies.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    )
    shuffled = shuffled.sortWithinPartitions(
        "shuffle_key", F.struct(*copies.columns).cast("string")
    )
    return restore_input_columns(
        shuffled,
        docs,
        "target_weight",
        "repetition_rate",
        "n_copies",
        "copy_no",
        "shuffle_key",
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
    size: Column,
) -> DataFrame:
    """Return `target_weight`, `repetition_rate` and `least_mass` for each source with positive size and weight.

    `least_mass` is the `poisson_lower_bound_pmf` of the repetition rate.
    """
    sizes = docs.select(
        _source_key().alias("source_key"), size.cast("bigint").alias("size")
    )
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > 0)
    )
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        weights_by_key = {
            "" if source is None else f"={source}": float(value)
            for source, value in weights.items()
        }
        weight = F.coalesce(map_lookup(F.col("source_key"), weights_by_key), F.lit(0.0))
    sources = sources.withColumn("weight", weight)
    sources, totals = run_with_metrics(
        checkpoint, sources, size=F.sum("size"), weight=F.sum("weight")
    )
    target = F.col("weight") / (totals["weight"] or 1.0)
    rate = target * (epochs * (totals["size"] or 0)) / F.col("size")
    return sources.filter(F.col("weight") > 0).select(
        "source_key",
        target.alias("target_weight"),
        rate.alias("repetition_rate"),
        poisson_lower_bound_pmf(rate).alias("least_mass"),
    )


def poisson_lower_bound_pmf(mean: Column) -> Column:
    """Return the Poisson PMF at the lower bound of the truncated support. Unlike exp(-mean), it never underflows."""
    initial = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"]
        return F.struct(
            (term * mean / (count + 1)).alias("term"),
            (acc["total"] + term).alias("total"),
        )

    return (
        1 / F.aggregate(F.sequence(*_poisson_bounds(mean)), initial, add_term)["total"]
    )


def poisson_quantile(
    probability: Column, mean: Column, lower_bound_pmf: Column
) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds `probability`.

    `lower_bound_pmf` is `poisson_lower_bound_pmf(mean)`, which callers precompute once per mean.
    """
    lower_bound, upper_bound = _poisson_bounds(mean)
    initial = F.struct(
        lower_bound_pmf.alias("mass"),
        probability.alias("left"),
        lower_bound.alias("count"),
    )

    def step(state: Column, count: Column) -> Column:
        next_state = F.struct(
            (state["mass"] * mean / count).alias("mass"),
            (state["left"] - state["mass"]).alias("left"),
            count.alias("count"),
        )
        return F.when(state["left"] >= state["mass"], next_state).otherwise(state)

    return F.aggregate(F.sequence(lower_bound + 1, upper_bound), initial, step)["count"]


def _poisson_bounds(mean: Column) -> tuple[Column, Column]:
    margin = TAIL_DEVIATIONS * (F.sqrt(mean) + 1)
    return F.greatest(F.floor(mean - margin), F.lit(0)), F.ceil(mean + margin)


def _explode_copies(df: DataFrame, is_heavy: bool) -> DataFrame:
    """Explode each row into `n_copies` rows. If `is_heavy`, repartition chunks of copies first to avoid skew."""
    chunk_starts = F.when(
        F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies", F.lit(COPIES_PER_TASK))
    )
    chunks = df.withColumn("first_no", F.explode(chunk_starts))
    if is_heavy:
        chunks = chunks.repartition(
            get_partition_count(df.sparkSession), "doc_rank", "first_no"
        )
    chunk_end = F.least(F.col("first_no") + (COPIES_PER_TASK - 1), "n_copies")
    return chunks.withColumn("copy_no", F.explode(F.sequence("first_no", chunk_end)))


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _hash_to_unit_interval(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 11) / float(2**53)
