"""Tests for line, paragraph and passage deduplication."""

import random

from panelhouse.llm.unit_dedup import remove_repeated_units
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, generate_text, get_removed_spans, words


def get_deduplicated_texts(frame, texts, **options):
    rows = (
        remove_repeated_units(frame(DOCS_SCHEMA, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [row.kept_text for row in rows]


def test_spans_and_texts_match_brute_force(frame, as_if_large):
    rng = random.Random(2)
    source_words = words(0, 400, "fr")
    lines = [generate_text(seed, rng.randint(1, 15), "de") for seed in range(12)] + [
        "",
        "  ",
    ]

    def generate_line():
        start = rng.randrange(len(source_words))
        passage_line = " ".join(
            [
                generate_text(rng.random(), 4),
                *source_words[start : start + rng.randint(45, 70)],
                "🌍",
            ]
        )
        return rng.choice(
            [passage_line, rng.choice(lines), f"\t{rng.choice(lines).upper()} \r"]
        )

    docs = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 5))))
        for doc_id in rng.sample(range(999), 70)
    ]
    rows = remove_repeated_units(frame(DOCS_SCHEMA, docs).repartition(3)).collect()
    assert {
        row.doc_id: (get_removed_spans(row), row.kept_text) for row in rows
    } == brute_force.dedupe_units(docs)


def test_keeps_only_first_occurrence_of_line_regardless_of_length(frame):
    line = generate_text(1, 12)
    texts = [f"Yes.\n{line}\nYes.\n{line}", f"  {line.upper()}\nYes.", line]
    assert get_deduplicated_texts(frame, texts) == [f"Yes.\n{line}\n", "", ""]


def test_deduplicates_single_character_lines_and_keeps_blank_lines(frame):
    assert get_deduplicated_texts(frame, ["x\n\n \ny", "\n \nX\nz\ny", " \n"]) == [
        "x\n\n \ny",
        "\n \nz\n",
        " \n",
    ]


def test_removes_duplicate_inline_passages_of_at_least_50_words(frame):
    passage = words(2, 50)
    texts = [
        " ".join(["a", *passage, "b"]),
        " ".join(["c", *passage, "d"]),
        " ".join(["e", *passage[1:], "f"]),
    ]
    assert get_deduplicated_texts(frame, texts) == [texts[0], "c  d", texts[2]]


def test_removes_passage_repeated_within_a_document(frame):
    passage = generate_text(3, 50)
    assert get_deduplicated_texts(frame, [f"a {passage} b {passage} c"]) == [
        f"a {passage} b  c"
    ]


def test_periodic_text_keeps_only_first_passage(frame):
    texts = [
        " ".join(["a"] * 51),
        " ".join(["b", "c"] * 90),
        " ".join(["d"] * 70),
        " ".join(["e", *["d"] * 60, "f"]),
    ]
    assert get_deduplicated_texts(frame, texts) == [
        *(text[:99] for text in texts[:3]),
        "e  f",
    ]


def test_paragraph_deduplication_requires_full_match(frame):
    first, second, third = (generate_text(seed, 12) for seed in range(3))
    texts = [f"{first}\n{second}", f"{first}\n{third}\n \n{first} {second}\n"]
    assert get_deduplicated_texts(
        frame, texts, unit="paragraph", passage_words=None
    ) == [texts[0], f"{first}\n{third}\n \n"]


def test_removes_only_lines_equal_after_full_case_folding(frame):
    pattern, complement = (
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    )
    distinct_texts = ["a fat cat", "a ﬂat cat", "Straße ﬃ", "strase f"]
    distinct_texts += [pattern, complement, " ".join(pattern), " ".join(complement)]
    texts = [*distinct_texts, "A FLAT CAT", "STRASSE FFI", pattern.upper()]
    deduped_df = remove_repeated_units(
        frame(DOCS_SCHEMA, list(enumerate(texts))), passage_words=None
    )
    assert [row.kept_text for row in deduped_df.orderBy("doc_id").collect()] == [
        *distinct_texts,
        "",
        "",
        "",
    ]
