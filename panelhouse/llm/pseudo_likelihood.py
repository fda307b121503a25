"""Score documents by masked pseudo-log-likelihood: the sum of token log-probabilities given left and right context.

A token is the 64-bit hash of a case-insensitive, whitespace-delimited word. Each token that is frequent enough to
train on gets its own vocabulary index, called a cell, in the `window_network`. Out-of-vocabulary (OOV) tokens share
one cell, whose probability is split by their exact corpus counts so that token probabilities sum to 1 in every context.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.arrays import lengths_to_offsets, run_offsets
from panelhouse.llm.documents import (
    doc_rank,
    select_ranked_texts,
    temp_column_name,
    text_hash,
    sanitized_text,
)
from panelhouse.llm.shards import buffer_tables
from panelhouse.llm.texts import (
    split_into_blocks,
    to_byte_buffer,
    decode_texts,
    split_words,
)
from panelhouse.llm.window_network import (
    N_SLOTS,
    initialize_weights,
    log_probabilities,
    train,
)
from panelhouse.scratch import checkpoint, run_with_metrics, new_scratch_path

SHARED_CELL = 0
# Token limits for the model replica that each core trains per round. The minimum amortizes the cost of shuffling a
# replica, and the maximum bounds task memory.
MIN_TOKENS_PER_COPY = 500_000
MAX_TOKENS_PER_COPY = 4_000_000
# Weights are averaged in fixed point at this scale, so that the result is independent of summation order.
_FIXED_POINT = 2**40
_WEIGHTS_PER_ROW = 2**14
# Weight deltas are quantized to int8 with one scale per short run. The error is far below the variation between shards.
_RUN_LENGTH = 32
_RUN = np.dtype([("unit", np.float32), ("steps", np.int8, _RUN_LENGTH)])
# Large enough that most tokens can be batched with others in the same cell.
_SCORING_BLOCK_BYTES = 2**23
_ENCODED = "doc_rank bigint, text_tag int, cells binary, rare_tokens binary"
_TERMS = "doc_rank bigint, text_tag int, token bigint, n_tokens bigint, millionths bigint, n_uses bigint"


class Vocabulary:
    """A lookup from in-vocabulary tokens, sorted in ascending order, to their cells."""

    def __init__(self, tokens: np.ndarray, cells: np.ndarray) -> None:
        self.tokens = tokens
        self._ended = np.append(tokens, np.iinfo(np.int64).max)
        self._cells = np.append(cells, np.int32(SHARED_CELL))
        # Tokens are uniformly distributed hashes, so their high bits approximate their sorted position.
        n_bits = len(tokens).bit_length() + 1
        self._shift = 64 - n_bits
        self._first_places = np.searchsorted(
            tokens, np.arange(2**n_bits) << self._shift
        ).astype(np.int32)

    def cells_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the cell of each token, or `SHARED_CELL` for OOV tokens."""
        positions = self._first_places.take(tokens >> self._shift)
        pending = np.flatnonzero(self._ended.take(positions) < tokens)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._ended.take(positions[pending]) < tokens[pending]]
        return np.where(
            self._ended.take(positions) == tokens,
            self._cells.take(positions),
            SHARED_CELL,
        )


class MaskedLanguageModel(NamedTuple):
    """A trained network, whose size scales with its vocabulary, and a table with the count `n` of each `token`.

    Unseen tokens get the same total mass as singletons (Good-Turing), spread uniformly over the hash space.
    `shared_mass` is this `unseen_mass` plus the counts of all OOV tokens. The training `corpus` is also stored in
    `encoded` form, so that it can be scored without being tokenized again.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame
    unseen_mass: int
    shared_mass: int
    corpus: DataFrame
    encoded: DataFrame


def train_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    rounds_per_epoch: int = 4,
    learning_rate: float = 0.01,
    seed: int = 0,
    min_count: int = 100,
    min_share: float = 5e-7,
) -> MaskedLanguageModel:
    """Count tokens and train a masked language model on the full corpus.

    A token enters the vocabulary if it occurs at least `min_count` times and makes up at least `min_share` of all
    tokens. This caps the vocabulary at 1 / `min_share` cells of 176 bytes each, which bounds all collected and
    broadcast data.

    Each round shards one split of the documents, trains a model replica per shard, and averages the replicas.
    Shards are assigned by id, so the model depends on the number of cores but not on input partitioning or task
    retries. If the corpus contains no words, all tokens are equally likely.
    """
    n = F.col("n")
    counts, totals = run_with_metrics(
        checkpoint, _count_tokens(docs), n_tokens=F.sum(n), n_single=F.count_if(n == 1)
    )
    n_tokens = totals["n_tokens"] or 0
    unseen_mass = totals["n_single"] + 1
    frequent_tokens = counts.filter(n >= max(min_count, min_share * n_tokens))
    vocabulary, cell_counts = _build_vocabulary(
        frequent_tokens.toArrow(), n_tokens + unseen_mass
    )
    encoded = _persist_random_splits(_encode(docs, vocabulary), rounds_per_epoch, seed)
    weights = initialize_weights(cell_counts, seed)
    n_rounds = epochs * rounds_per_epoch
    for round_index in range(n_rounds):
        epoch, split_index = divmod(round_index, rounds_per_epoch)
        texts = encoded.filter(F.col("share") == split_index).select(
            F.xxhash64("draw", F.lit(epoch)).alias("draw"), "cells"
        )
        decayed_rate = learning_rate * (1 - round_index / n_rounds) ** 2
        weights = _train_round(
            texts, weights, n_tokens / rounds_per_epoch, decayed_rate
        )
    return MaskedLanguageModel(
        vocabulary,
        weights,
        counts,
        unseen_mass,
        int(cell_counts[SHARED_CELL]),
        docs,
        encoded,
    )


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity`. High perplexity indicates low-quality text.

    Scores depend only on the text, so identical texts get identical scores. A text that is null or has no words
    gets a log-likelihood of 0 and a null perplexity. A very long text uses about 60 times its size in task memory.
    Empty input produces empty output. Other columns are preserved unless they have the name of a result column.
    """
    rank_col = temp_column_name()
    hash_col = temp_column_name()
    totals_col = temp_column_name()
    encoded = model.encoded if docs is model.corpus else _encode(docs, model.vocabulary)
    totals = _sum_log_likelihoods(encoded, model).select(
        F.struct("*").alias(totals_col)
    )
    # Compute the join keys up front so that the text column is shuffled only if the caller selects it.
    keyed = docs.withColumns({rank_col: doc_rank(), hash_col: text_hash()})
    join_condition = (F.col(rank_col) == F.col(totals_col)["doc_rank"]) & (
        F.col(hash_col) == F.col(totals_col)["text_tag"]
    )
    n_tokens = F.col(totals_col)["n_tokens"]
    total = F.col(totals_col)["total"]
    perplexity = F.exp(-F.try_divide(total, n_tokens))
    scores = {
        "n_tokens": n_tokens,
        "pseudo_log_likelihood": total,
        "pseudo_perplexity": perplexity,
    }
    return (
        keyed.join(totals.hint("merge"), join_condition, "left")
        .withColumns(scores)
        .drop(rank_col, hash_col, totals_col)
    )


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a block of texts, returning a flat token array and each text's offsets into it."""
    words = split_words(decode_texts(texts))
    return words.hashes.view(np.int64), words.offsets


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buffer_tables(
            pa.table({"token": tokenize_texts(block["text"])[0]})
            for block in split_into_blocks(batches)
        ):
            yield pa.record_batch(
                list(np.unique(table["token"].to_numpy(), return_counts=True)),
                ["token", "n"],
            )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "token bigint, n bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _build_vocabulary(
    frequent_tokens: pa.Table, total_mass: int
) -> tuple[Vocabulary, np.ndarray]:
    """Assign cells by descending count and return the vocabulary and cell counts. The OOV cell gets the remaining mass."""
    frequent_tokens = frequent_tokens.sort_by(
        [("n", "descending"), ("token", "ascending")]
    )
    tokens = frequent_tokens["token"].to_numpy()
    counts = frequent_tokens["n"].to_numpy()
    cell_counts = np.pad(
        np.append(total_mass - counts.sum(), counts),
        (0, max(N_SLOTS - 1 - len(counts), 0)),
    )
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], (order + 1).astype(np.int32)), cell_counts


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as the `cells` of its tokens, storing its OOV tokens in `rare_tokens`."""

    def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            tokens, offsets = tokenize_texts(block["text"])
            cells = vocabulary.cells_of(tokens)
            oov_indices = np.flatnonzero(cells == SHARED_CELL)
            encoded = block.select(["doc_rank", "text_tag"]).append_column(
                "cells", pack_binary_column(cells, offsets)
            )
            yield encoded.append_column(
                "rare_tokens",
                pack_binary_column(
                    tokens[oov_indices], np.searchsorted(oov_indices, offsets)
                ),
            )

    return select_ranked_texts(docs).mapInArrow(encode_partition, _ENCODED)


def _persist_random_splits(encoded: DataFrame, n_splits: int, seed: int) -> DataFrame:
    """Add a random key (`draw`) and write the texts partitioned by split (`share`), so each split can be read alone."""
    df = encoded.withColumn("draw", F.xxhash64("doc_rank", F.lit(seed)))
    df, path = df.withColumn(
        "share", F.pmod("draw", F.lit(n_splits))
    ), new_scratch_path(df.sparkSession, "cells")
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, partitionBy="share"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _train_round(
    texts: DataFrame, weights: np.ndarray, n_tokens: float, learning_rate: float
) -> np.ndarray:
    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("cells", "ascending")])
        cells, offsets = _unpack_binary_column(
            shard["cells"].combine_chunks(), np.int32
        )
        trained = train(
            weights, cells, offsets, learning_rate, abs(shard["draw"][0].as_py())
        )
        starts = np.arange(0, len(weights), _WEIGHTS_PER_ROW)
        chunks = [
            chunk.tobytes()
            for chunk in np.split(
                _to_runs(trained - weights), starts[1:] // _RUN_LENGTH
            )
        ]
        token_fractions = np.full(
            len(starts), len(cells) / max(n_tokens, 1) * _FIXED_POINT
        )
        return pa.table({"start": starts, "share": token_fractions, "changes": chunks})

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for update in (row for batch in batches for row in batch.to_pylist()):
            # The last element accumulates the shards' token fractions, the denominator of the weighted average.
            runs = np.frombuffer(update["changes"], _RUN)
            changes = np.append(runs["steps"] * runs["unit"].astype(float)[:, None], 1)
            sums = sums + (changes * update["share"]).astype(np.int64)
        means = (sums[:-1] / max(sums[-1], 1)).astype(np.float32)
        yield pa.record_batch(
            {"start": [update["start"]], "changes": [means.tobytes()]}
        )

    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_waves = ceil(n_tokens / MAX_TOKENS_PER_COPY / n_cores)
    n_shards = max(min(n_waves * n_cores, ceil(n_tokens / MIN_TOKENS_PER_COPY)), 1)
    sharded = texts.withColumn("shard", F.pmod(F.hash("draw"), F.lit(n_shards)))
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    updates = shards.applyInArrow(
        fit_shard, "start bigint, share double, changes binary"
    )
    means = (
        updates.groupBy("start")
        .applyInArrow(average_updates, "start bigint, changes binary")
        .toArrow()
        .sort_by("start")
    )
    changes = np.frombuffer(b"".join(means["changes"].to_pylist()), np.float32)
    return weights + changes[: len(weights)] if len(changes) else weights


def _to_runs(changes: np.ndarray) -> np.ndarray:
    changes = np.pad(changes, (0, -len(changes) % _RUN_LENGTH)).reshape(-1, _RUN_LENGTH)
    runs = np.empty(len(changes), _RUN)
    runs["unit"] = np.abs(changes).max(axis=1, initial=1e-12) / np.iinfo(np.int8).max
    runs["steps"] = np.rint(changes / runs["unit"][:, None])
    return runs


def _sum_log_likelihoods(encoded: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    weights = model.weights

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, _SCORING_BLOCK_BYTES):
            yield from _compute_likelihood_terms(
                block, weights
            ).combine_chunks().to_batches()

    texts = encoded.select(
        "doc_rank", "text_tag", F.col("cells").alias("text"), "rare_tokens"
    )
    terms = texts.mapInArrow(score_partition, _TERMS).join(
        model.counts.hint("merge"), "token", "left"
    )
    oov_log_prob = F.log(
        (F.zeroifnull("n") + model.unseen_mass / 2**64) / model.shared_mass
    )
    fixed_point_sum = F.sum(
        F.coalesce(
            "millionths", F.col("n_uses") * F.rint(oov_log_prob * 1e6).cast("bigint")
        )
    )
    # Duplicate rows each contribute the same terms, so divide by the number of rows.
    total = fixed_point_sum / F.count("n_tokens") / 1e6
    return terms.groupBy("doc_rank", "text_tag").agg(
        F.max("n_tokens").alias("n_tokens"), total.alias("total")
    )


def _compute_likelihood_terms(block: pa.RecordBatch, weights: np.ndarray) -> pa.Table:
    """Return one row per text with the network's summed log-probability, plus one per distinct OOV token in the text."""
    cells, offsets = _unpack_binary_column(block["text"], np.int32)
    # Sum in fixed point (millionths) so that the result is exact and independent of other rows in the block.
    sums = np.diff(
        lengths_to_offsets(
            np.rint(log_probabilities(weights, cells, offsets) * 1e6).astype(np.int64)
        )[offsets]
    )
    keys = {name: block[name] for name in ("doc_rank", "text_tag")}
    oov_tokens, oov_offsets = _unpack_binary_column(block["rare_tokens"], np.int64)
    row_indices = np.repeat(np.arange(len(block)), np.diff(oov_offsets))
    oov_tokens = oov_tokens[np.lexsort((oov_tokens, row_indices))]
    boundaries = run_offsets(row_indices, oov_tokens)
    oov_terms = {
        name: column.take(row_indices[boundaries[:-1]]) for name, column in keys.items()
    }
    oov_terms |= {"token": oov_tokens[boundaries[:-1]], "n_uses": np.diff(boundaries)}
    # Text-level rows need no count lookup. Use the rank as a placeholder join key to avoid skew.
    text_terms = keys | {
        "token": block["doc_rank"],
        "n_tokens": np.diff(offsets),
        "millionths": sums,
    }
    return pa.concat_tables(
        [pa.table(text_terms), pa.table(oov_terms)], promote_options="default"
    )


def _unpack_binary_column(
    column: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
