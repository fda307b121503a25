"""Tests for benchmark contamination detection, using synthetic questions."""

import random

from panelhouse.llm import decontamination
from panelhouse.llm.decontamination import find_leaks, flag_contaminated
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the market and {} walks {} {} to school. How much farther does {} walk than {}?"
REPARAMETERISED_LABEL = "reparameterised"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 12, "km", "Bob", 3, "km", "Ann", "Bob"
)


def test_flags_verbatim_and_reparameterised_questions_but_not_inconsistent_substitutions(
    frame,
):
    cases = {
        f"Try this: {ORIGINAL_QUESTION} Easy.": "verbatim",
        ORIGINAL_QUESTION.upper().replace(" ", " \n"): "verbatim",
        QUESTION_TEMPLATE.format(
            "Li Na", "1,200.5", "miles", "Émile", "forty-two", "miles", "Li Na", "Émile"
        ): REPARAMETERISED_LABEL,
        QUESTION_TEMPLATE.format(
            "Sue", 7, "feet", "Tom", 5, "feet", "Kim", "Tom"
        ): None,
        QUESTION_TEMPLATE.format(
            "Sue", 7, "feet", "Sue", 5, "feet", "Sue", "Sue"
        ): None,
        QUESTION_TEMPLATE.format(
            "Sue", 7, "feet", "Tom", 5, "hours", "Sue", "Tom"
        ): None,
        QUESTION_TEMPLATE.format(7, "Sue", "feet", 5, "Tom", "feet", 7, 5): None,
        "Ann walks 12 km to the market, where she buys nothing at all and goes home.": None,
    }
    flagged = flag_contaminated(
        frame(DOCS_SCHEMA, list(enumerate(cases))),
        frame(BENCHMARK_SCHEMA, [(1, ORIGINAL_QUESTION)]),
    )
    rows = flagged.orderBy("doc_id").collect()
    assert [(row.is_contaminated, row.leak_kind) for row in rows] == [
        (bool(kind), kind) for kind in cases.values()
    ]
    assert rows[0].text[
        rows[0].leak_start : rows[0].leak_end
    ] == ORIGINAL_QUESTION.rstrip("?")


def test_requires_full_window_or_short_item_match_when_filter_is_saturated(
    frame, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    long_tokens = generate_text(1, 40).split()
    short_item = generate_text(2, 7)
    numeric_item = ", ".join(map(str, range(20)))
    items = [
        (5, " ".join(long_tokens)),
        (9, " ".join(long_tokens)),
        (6, short_item),
        (7, "yes or no"),
        (8, numeric_item),
    ]
    items += [(None, None), (2, "")]
    texts = [
        " ".join(long_tokens[4:17]),
        " ".join(long_tokens[4:16]),
        f"so {short_item} then",
        "yes or no",
        ", ".join("7" * 20),
    ]
    leaks = find_leaks(
        frame(DOCS_SCHEMA, list(enumerate(texts))), frame(BENCHMARK_SCHEMA, items)
    )
    assert_rows_equal(leaks.select("doc_rank", "item_id"), [(0, 5), (2, 6), (3, 7)])


def test_empty_benchmark_flags_nothing(frame):
    flagged = flag_contaminated(
        frame(DOCS_SCHEMA, [(1, ORIGINAL_QUESTION)]), frame(BENCHMARK_SCHEMA, [])
    )
    assert_rows_equal(flagged.select("is_contaminated", "n_leaks"), [(False, 0)])


def test_classifies_leaks_of_short_unsegmented_and_numeric_items(frame):
    chinese = "小明有三个苹果他给了小红两个请问小明现在还剩下几个苹果"
    fruit_template = (
        "A basket holds {} apples and {} pears so how many fruits are in it"
    )
    numeric_template = "add {}, {}, {}, {} then take {}, {}, {}, {} off times {}, {}, {}, {} over {}, {}, {}, {} please"
    items = [
        "Who wrote Crime and Punishment?",
        "yes or no",
        chinese,
        fruit_template.format(3, 3),
        numeric_template.format(*range(16)),
    ]
    cases = [
        ("Quiz! Who wrote Crime and Punishment? Nobody knew.", True, "verbatim", 1.0),
        ("I wonder who wrote War and Peace.", False, "weak", 1.0),
        ("Just say yes or no today.", False, "weak", 1.0),
        ("Yes, or no?", True, "verbatim", 1.0),
        (f"老师问{chinese}大家都不会", True, "verbatim", 1.0),
        (chinese[:12], False, None, None),
        (fruit_template.format(5, 7), True, REPARAMETERISED_LABEL, 0.5),
        (numeric_template.format(*range(50, 66)), True, REPARAMETERISED_LABEL, 1.0),
    ]
    docs = frame(
        DOCS_SCHEMA, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    flagged = flag_contaminated(docs, frame(BENCHMARK_SCHEMA, list(enumerate(items))))
    assert_rows_equal(
        flagged.select("text", "is_contaminated", "leak_kind", "leak_consistency"),
        cases,
    )


def test_contamination_flags_match_brute_force(frame):
    rng = random.Random(0)
    slots = [["Ann", "Bob", "Cy"], ["1", "2", "3"], ["km", "kg", "ml"]]
    literals = iter(dict.fromkeys(generate_text(5, 900).split()))
    items = [
        [
            (
                rng.choice(rng.choice(slots))
                if pos % 5 and rng.random() < 0.6
                else next(literals)
            )
            for pos in range(n)
        ]
        for n in range(1, 30)
    ]

    def perturb(item):
        substitutions = {
            old: new
            for values in slots
            for old, new in zip(values, rng.sample(values, 3))
        }
        substitution_rate = rng.choice([0, 0.9, 1])
        perturbed = [
            (
                substitutions.get(token, token)
                if rng.random() < substitution_rate
                else token
            )
            for token in item
        ]
        return ["so"] * rng.randint(0, 1) + perturbed[rng.choice([0, 0, 4, 9]) :]

    texts = [perturb(rng.choice(items)) for _ in range(500)]
    docs, benchmark = (
        [(row_id, ", ".join(tokens)) for row_id, tokens in enumerate(rows)]
        for rows in (texts, items)
    )
    expected = [
        (n, any(brute_force.is_contaminated(text, item) for item in items))
        for n, text in enumerate(texts)
    ]
    flagged = flag_contaminated(
        frame(DOCS_SCHEMA, docs), frame(BENCHMARK_SCHEMA, benchmark)
    )
    assert_rows_equal(flagged.select("doc_id", "is_contaminated"), expected)
