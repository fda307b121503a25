"""Brute-force reference implementations of the operators. Documents are (id, text) pairs."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import combinations, groupby
from os.path import commonprefix
from re import findall, finditer

import numpy as np
from xxhash import xxh64_intdigest

from panelhouse.llm.window_network import unpack_layers

Docs = Sequence[tuple[int, str | None]]


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def dedupe_bytes(docs: Docs, width: int = 50) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        removed = {
            pos
            for start, window in enumerate(windows)
            if window in seen
            for pos in range(start, start + width)
        }
        results[doc_id] = positions_to_spans(removed), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        seen.update(windows)
    return results


def dedupe_units(docs: Docs, n_words: int = 50) -> dict[int, tuple[list, str | None]]:
    seen_lines = set()
    seen_passages = set()
    results = {}
    for doc_id, text in sorted(docs):
        removed = set()
        for line in finditer(r"[^\n]*\n?", text or ""):
            normalized = " ".join(line[0].casefold().split())
            if normalized and normalized in seen_lines:
                removed.update(range(*line.span()))
            seen_lines.add(normalized)
        words = list(finditer(r"\S+", text or ""))
        casefolded = [word[0].casefold() for word in words]
        passages = [
            " ".join(casefolded[start : start + n_words])
            for start in range(len(words) - n_words + 1)
        ]
        for first, end in positions_to_spans(
            start for start, passage in enumerate(passages) if passage in seen_passages
        ):
            removed.update(range(words[first].start(), words[end + n_words - 2].end()))
        earliest_ends = {}
        for start, passage in enumerate(passages):
            end = words[start + n_words - 1].end()
            removed.update(
                range(
                    max(words[start].start(), earliest_ends.setdefault(passage, end)),
                    end,
                )
            )
        seen_passages.update(passages)
        results[doc_id] = positions_to_spans(removed), text and "".join(
            char for pos, char in enumerate(text) if pos not in removed
        )
    return results


def shingles(text: str | None, n_words: int = 5) -> list[tuple]:
    words = (text or "").casefold().split()
    return [
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, 1))
    ]


def jaccard(first: str, second: str) -> float:
    first_set = set(shingles(first))
    second_set = set(shingles(second))
    return len(first_set & second_set) / len(first_set | second_set)


def max_alignment_matches(
    first: Sequence,
    second: Sequence,
    max_lag: float = float("inf"),
    max_lead: float = float("inf"),
) -> int:
    row = [0] * (len(second) + 1)
    for i, left in enumerate(first):
        prev_row, row = row, [0]
        for j, right in enumerate(second):
            row.append(
                prev_row[j] + 1
                if left == right and -max_lag <= j - i <= max_lead
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def near_duplicate_classes(docs: Docs, threshold: float = 0.8) -> dict[int, int]:
    sequences = {doc_id: list(map(hash, shingles(text))) for doc_id, text in docs}
    sets = {doc_id: set(sequence) for doc_id, sequence in sequences.items()}

    def is_near_duplicate(id_a: int, id_b: int) -> bool:
        first, second = sequences[id_a], sequences[id_b]
        upper_bound = len(sets[id_a] & sets[id_b]) + len(first) - len(sets[id_a])
        if (
            first == second
            or upper_bound < threshold * max(len(first), len(second))
            or sets[id_a].isdisjoint(sets[id_b])
        ):
            return first == second
        matches = max_alignment_matches(first, second)
        return matches / (len(first) + len(second) - matches) >= threshold

    return components(
        sequences,
        (pair for pair in combinations(sequences, 2) if is_near_duplicate(*pair)),
    )


def simhash(text: str | None) -> int:
    words = findall(
        r"[^\x20\x09-\x0D]+",
        "".join(c.lower() if c.isascii() else c for c in text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: Sequence[tuple[int, int]], max_distance: int = 3
) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id, _ in fingerprints}
    for (id_a, hash_a), (id_b, hash_b) in combinations(fingerprints, 2):
        if (hash_a ^ hash_b).bit_count() <= max_distance and roots[id_a] != roots[id_b]:
            low, high = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


def build_infilling_example(
    doc_id: int, text: str | None
) -> tuple[int, str, int | None, int | None, str]:
    text = text or ""
    digest = sha256(f"1:{doc_id}".encode()).digest()
    *split_draws, form_draw, order_draw = (
        int.from_bytes(digest[start : start + 4]) for start in range(0, 16, 4)
    )
    units = findall("[A-Za-z]+|[^A-Za-z]", text)
    if not text or findall("<[PSM]>", text) or form_draw % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in split_draws)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if order_draw % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def is_within_one_edit(first: str, second: str) -> bool:
    if first == second or abs(len(first) - len(second)) > 1:
        return False
    pos = len(commonprefix([first, second]))
    return (
        first[pos + 1 :] in (second[pos + 1 :], second[pos:])
        or first[pos:] == second[pos + 1 :]
    )


def find_spelling_variants(
    counts: Mapping[str, int], min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> list:
    counts = {
        word: n
        for word, n in sorted(counts.items())
        if len(word) >= min_length and n >= min_count
    }
    letters = {"", *"".join(counts)}

    def generate_edits(word: str) -> set[str]:
        return {
            word[:pos] + letter + word[pos + n :]
            for pos in range(len(word) + 1)
            for n in (0, 1)
            for letter in letters
        }

    neighbours = {
        word: sorted(
            edit for edit in generate_edits(word) if edit in counts and edit != word
        )
        for word in counts
    }
    most_frequent = {
        word: max(candidates, key=counts.get)
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in most_frequent.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def masked_scores(weights: np.ndarray, cells: Sequence[int]) -> Iterable[float]:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    layers = unpack_layers(weights)
    padded_ids = [0, 0, *(cell + 1 for cell in cells), 0, 0]
    for pos, cell in enumerate(cells):
        inputs = np.concatenate(
            [layers.embeddings[padded_ids[pos + offset]] for offset in (0, 1, 3, 4)]
        )
        hidden = np.append(
            np.tanh(layers.hidden @ inputs + layers.hidden_bias[:, 0])[:-1], 1
        )
        group, index = divmod(cell if cell < 1024 else 512 + cell % 512, 32)
        score = (
            log_softmax(layers.groups @ hidden)[group]
            + log_softmax(layers.cells[group] @ hidden)[index]
        )
        for width in (512 * 2**level for level in range(20) if cell >= 512):
            if (node := (cell - 512) % width + width - 512) < len(layers.forks):
                score += log_softmax(np.array([0, layers.forks[node] @ hidden]))[
                    (cell - 512) // width % 2
                ]
        yield score


def is_contaminated(text: Sequence[str], item: Sequence[str]) -> bool:
    def slot_type(token: str) -> str | None:
        return (
            "#"
            if token.isdigit()
            else (
                "@" if token.istitle() else "$" if token in ("km", "kg", "ml") else None
            )
        )

    def find_matching_windows(
        shift: int, normalize: Callable[[str], str]
    ) -> list[range]:
        windows = (
            range(start, start + width) for start in range(len(item) - width + 1)
        )
        in_bounds = (
            window for window in windows if 0 <= window[0] + shift <= len(text) - width
        )
        return [
            window
            for window in in_bounds
            if all(
                normalize(item[pos]) == normalize(text[pos + shift]) for pos in window
            )
        ]

    width = min(len(item), 13)
    for shift in range(-len(item), len(text)):
        if find_matching_windows(shift, str) and (
            width >= 6 or len(", ".join(item)) >= 24 or len(text) == width
        ):
            return True
        windows = find_matching_windows(shift, lambda token: slot_type(token) or token)
        positions = {pos for window in windows for pos in window}
        names, units = (
            {
                (item[pos], text[pos + shift])
                for pos in positions
                if slot_type(item[pos]) == kind
            }
            for kind in "@$"
        )
        is_consistent = len(dict(names | units)) == len(names | units) and len(
            {new for _, new in names}
        ) == len(names)
        is_distinctive = any(
            width >= 6
            and 2 * sum(bool(slot_type(item[pos])) for pos in window) <= width
            for window in windows
        )
        if is_consistent and (
            is_distinctive or sum(not slot_type(item[pos]) for pos in positions) >= 6
        ):
            return True
    return False


def path_templates(
    pages: Sequence[tuple[tuple[str, ...], bool]], depth: int = 0, prefix: str = ""
) -> dict[tuple, str]:
    descendants = [(path, is_bad) for path, is_bad in pages if len(path) > depth]
    counts = Counter(path[depth] for path, _ in descendants)
    bad_counts = Counter(path[depth] for path, is_bad in descendants if is_bad)

    def generalize_segment(segment: str) -> str:
        if counts[segment] < 5:
            return "*"
        peers = [
            s
            for s in counts
            if counts[s] >= 5
            and (2 * bad_counts[s] >= counts[s])
            == (2 * bad_counts[segment] >= counts[segment])
        ]
        largest = max(peers, key=lambda s: (counts[s], bad_counts[s], s))
        pooled_rate = (bad_counts[segment] + bad_counts[largest]) / (
            counts[segment] + counts[largest]
        )
        std_error = (
            pooled_rate
            * (1 - pooled_rate)
            * (1 / counts[segment] + 1 / counts[largest])
        ) ** 0.5
        has_similar_rate = (
            abs(
                bad_counts[segment] / counts[segment]
                - bad_counts[largest] / counts[largest]
            )
            <= 1.96 * std_error
        )
        return f"~{largest}" if has_similar_rate and peers[1:] else segment

    templates = {path: prefix for path, _ in pages}
    for child in set(map(generalize_segment, counts)):
        child_pages = [
            page for page in descendants if generalize_segment(page[0][depth]) == child
        ]
        templates |= path_templates(child_pages, depth + 1, f"{prefix}/{child}")
    return templates
