import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelhouse.llm import hamming_trie
from panelhouse.llm.arrays import is_run_start
from panelhouse.llm.buckets import search_buckets_by_shard
from panelhouse.llm.hamming_trie import build_tries, find_close_pairs
from panelhouse.llm.simhash import add_simhash, fingerprint_to_hex, cluster_fingerprints
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, replace_words, generate_text

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def flip_bits(key, positions):
    return key ^ sum(1 << position for position in positions)


def to_signed_int64(key):
    return key - (key >> 63 << 64)


def get_actual_and_expected_pairs(groups, max_distance):
    group_ids, keys = zip(
        *sorted(
            {(group_id, key) for group_id, group in enumerate(groups) for key in group}
        )
    )
    tries = build_tries(np.array(keys, np.uint64), is_run_start(np.array(group_ids)))
    actual = sorted(
        tuple(sorted(pair))
        for pairs in find_close_pairs(tries, max_distance)
        for pair in pairs.T.tolist()
    )
    same_group_pairs = (
        pair
        for pair in combinations(range(len(keys)), 2)
        if group_ids[pair[0]] == group_ids[pair[1]]
    )
    return actual, [
        (i, j)
        for i, j in same_group_pairs
        if (keys[i] ^ keys[j]).bit_count() <= max_distance
    ]


@settings(deadline=None)
@given(
    centre=st.integers(0, 2**64 - 1),
    groups=st.lists(
        st.lists(st.sets(st.integers(0, 63), max_size=4), min_size=1, max_size=25),
        min_size=1,
        max_size=3,
    ),
    budget=st.integers(0, 5),
)
def test_trie_self_join_finds_each_close_pair_once(centre, groups, budget):
    actual, expected = get_actual_and_expected_pairs(
        [[flip_bits(centre, positions) for positions in group] for group in groups],
        budget,
    )
    assert actual == expected


def test_dense_trie_self_join_with_small_batches(monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 50)
    actual, expected = get_actual_and_expected_pairs([range(300)], 3)
    assert actual == expected and len(actual) > 10_000


def test_fingerprints_match_brute_force(frame):
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "One TWO",
        "a b c d",
        "É\u00a0é x\x1cy z 🌍",
    ]
    texts += ["a b " * 99, generate_text(1, 900)]
    hashed_df = add_simhash(frame(DOCS_SCHEMA, list(enumerate(texts))))
    expected = [
        (doc_id, f"{brute_force.simhash(text):016x}")
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        hashed_df.select("doc_id", fingerprint_to_hex("fingerprint")), expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(frame):
    hashed_df = add_simhash(frame(DOCS_SCHEMA, [(1, " The  quick\nFOX ")]))
    assert hashed_df.select(
        F.col("fingerprint") == F.xxhash64(F.lit("the quick fox"))
    ).first()[0]


def test_duplicates_and_near_duplicates_share_a_component(frame):
    text = generate_text(1, 3000)
    docs = frame(
        DOCS_SCHEMA,
        [
            (5, text),
            (3, replace_words(text, 700)),
            (9, text.upper()),
            (4, generate_text(2, 3000)),
        ],
    )
    clustered_df = cluster_fingerprints(add_simhash(docs))
    assert_rows_equal(
        clustered_df.select("doc_id", "component_id", "component_size"),
        [(5, 3, 3), (3, 3, 3), (9, 3, 3), (4, 4, 1)],
    )


@pytest.mark.parametrize(
    ("max_distance", "capacity"), [(3, 10_000), (3, 40), (0, 40), (6, 10_000)]
)
def test_components_match_brute_force(frame, as_if_large, max_distance, capacity):
    rng = random.Random(0)
    dense_keys = [
        flip_bits(2**63 + 12345, rng.sample(range(64), rng.randint(3, 5)))
        for _ in range(150)
    ]
    chained_keys = [flip_bits(rng.getrandbits(1), range(3 * n)) for n in range(21)]
    isolated_keys = [rng.getrandbits(64) for _ in range(60)]
    keys = [
        *dense_keys,
        *chained_keys,
        *isolated_keys,
        *(flip_bits(key, rng.sample(range(64), 3)) for key in dense_keys[:50]),
        *[0] * 100,
    ]
    fingerprints = list(zip(rng.sample(range(-500, 500), len(keys)), keys))
    clustered_df = cluster_fingerprints(
        frame(
            FINGERPRINT_SCHEMA,
            [(doc_id, to_signed_int64(key)) for doc_id, key in fingerprints],
        ),
        max_distance,
        capacity,
    )
    expected = brute_force.hamming_components(fingerprints, max_distance)
    assert_rows_equal(
        clustered_df.select("doc_id", "component_id"), list(expected.items())
    )


def test_handles_null_fingerprints_null_ids_and_duplicate_ids(frame):
    rows = [
        (1, None),
        (2, None),
        (None, 0),
        (7, 1),
        (7, 1),
        (7, -1),
        (6, -2),
        (None, 0xFF00),
    ]
    clustered_df = cluster_fingerprints(frame(FINGERPRINT_SCHEMA, rows))
    expected = [(1, 1), (2, 1), (7, 3), (7, 3), (7, 3), (6, 2), (6, 2), (None, 1)]
    assert_rows_equal(
        clustered_df, [row + result for row, result in zip(rows, expected)]
    )


def test_oversized_buckets_are_split_to_fit_capacity(spark):
    def refine_buckets(df):
        refined_df = df.withColumn("n_bits", F.col("n_bits") - 3)
        return refined_df.withColumns(
            {
                "bucket": F.expr("xxhash64(n_bits, id >> n_bits)"),
                "is_finest": F.lit(False),
            }
        )

    def count_rows_per_bucket(shard: pa.Table) -> pa.Table:
        return shard.group_by("bucket").aggregate([("id", "count")])

    df = spark.range(1040).withColumn("n_bits", F.lit(12))
    sizes_df = search_buckets_by_shard(
        df,
        refine_buckets,
        count_rows_per_bucket,
        "bucket bigint, id_count bigint",
        capacity=20,
    )
    assert sorted(row.id_count for row in sizes_df.collect()) == [8] * 128 + [16]
