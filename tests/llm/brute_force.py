"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.support import Texts, lower, words


def ngrams(tokens: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def shingles(tokens: list[str], length: int) -> list[tuple[str, ...]]:
    return ngrams(tokens, min(length, len(tokens))) if tokens else []


def jaccard_join(
    texts: Texts, shingle_words: int, threshold: str
) -> dict[int, tuple[int, int, int]]:
    """Return (shingle count, connected component id, neighbor count) for each document id."""
    shingle_sets = {
        doc_id: set(shingles(words(lower(text)), shingle_words))
        for doc_id, text in texts.items()
    }
    neighbors = defaultdict(set)
    min_similarity = Fraction(threshold)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (overlap := len(left & right)) and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        ):
            neighbors[left_id].add(right_id)
            neighbors[right_id].add(left_id)
    component_ids: dict[int, int] = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbors[doc_id]),
        )
        for doc_id in texts
    }


def ngram_counts(text: str | None, order: int) -> Counter:
    tokens = words(lower(text))
    return Counter(
        [()] * len(tokens)
        + [ngram for n in range(1, order + 1) for ngram in ngrams(tokens, n)]
    )


def backoff_score(
    text: str | None, counts: Counter, order: int, held_out_counts: Counter
) -> float:
    def score(ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (counts[()] - held_out_counts[()] + 1)
        if counts[ngram] > held_out_counts[ngram]:
            return (counts[ngram] - held_out_counts[ngram]) / (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            )
        return 0.4 * score(ngram[1:])

    tokens = words(lower(text))
    return sum(
        math.log10(score(tuple(tokens[max(end - order, 0) : end])))
        for end in range(1, len(tokens) + 1)
    )


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def contamination(
    texts: Texts, items: list[tuple], window_words: int = 10
) -> dict[int, tuple[int, int, list[str]]]:
    """Return (word count, matched word count, matched benchmark item ids) for each document id."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in shingles(terms(text), window_words):
            item_ids_by_window[window].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        tokens = terms(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start, window in enumerate(ngrams(tokens, size)):
                if window in item_ids_by_window:
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        results[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def deduplicate_lines(
    texts: Texts, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> dict[int, list[str]]:
    def normalize_line(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    lines_by_doc = {
        doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)
    }
    doc_freq = Counter(
        key
        for lines in lines_by_doc.values()
        for key in set(map(normalize_line, lines))
    )
    retained_lines = {doc_id: [] for doc_id in texts}
    seen = set()
    for doc_id, lines in lines_by_doc.items():
        for line, key in zip(lines, map(normalize_line, lines)):
            if (
                len(key) < min_chars
                or doc_freq[key] < min_docs
                or (keep_first and key not in seen)
            ):
                retained_lines[doc_id].append(line)
            seen.add(key)
    return retained_lines


def quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams(tokens, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def mixture_targets(sizes: dict, weights: dict, budget: float = 1.0) -> dict:
    """Allocate the word budget by weight, iteratively capping sources at 3x their size and reallocating the excess."""
    capped: dict = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes.keys() - capped.keys()
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: weight and remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def pattern_spans(
    text: str | None, assign_group: int = 2
) -> list[tuple[str, int, int]]:
    assign_regex = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_regex, assign_group, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
