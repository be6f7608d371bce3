"""Prefix filtering with token combinations (Wang et al., 2016): similar sets are guaranteed to share a signature.

Tokens are sorted in a global order, rarest first. Each has an *arity* k, which grows with its frequency, and belongs
to a group of tokens of that arity. A signature combines k tokens from one group: rare tokens are selective on their
own, frequent ones only in combination. A prefix's *coverage* is the number of tokens that must be removed to eliminate
all its signatures. It is extended until its coverage exceeds the number a similar set may lack, so a signature matches.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations


def prefix_signatures(
    tokens: list[int],
    arities: list[int],
    set_size: int,
    threshold: Fraction,
    max_arity: int,
) -> set[int]:
    """Return the signatures for a set of ``set_size`` tokens, given only the tokens it shares with other sets.

    The group count grows with set size, which keeps the signature count linear in ``set_size``. Both sets in a pair
    use the larger size rounded down to a power of two, so signatures are generated for every power a match could have.
    """
    # Tokens unique to this set sort first, and each adds one to the coverage.
    required_coverage = len(tokens) - math.ceil(threshold * set_size) + 1
    signatures: set[int] = set()
    for bits in range(
        set_size.bit_length(), math.floor(set_size / threshold).bit_length() + 1
    ):
        n_groups = _group_count(2 ** (bits - 1), threshold, max_arity)
        signatures.update(
            _iter_signatures(tokens, arities, required_coverage, n_groups)
            if n_groups
            else tokens[: max(required_coverage, 0)]
        )
    return signatures


def _group_count(min_size: int, threshold: Fraction, max_arity: int) -> int:
    """Return the groups per arity: a few prefix tokens each, capped so any qualifying overlap forms a signature."""
    slack_per_group = max(sum(range(max_arity)), 1)
    max_groups = (math.ceil(threshold * min_size) - 1) // slack_per_group
    return min(math.ceil((1 - threshold) * min_size / 2), max_groups)


def _iter_signatures(
    tokens: list[int], arities: list[int], remaining_coverage: int, n_groups: int
) -> Iterator[int]:
    prefix_groups: dict[tuple[int, int], list[int]] = defaultdict(list)
    for token, arity in zip(tokens, arities):
        if remaining_coverage <= 0:
            return
        group = prefix_groups[arity, token % n_groups] if arity > 1 else []
        for other_tokens in combinations(group, arity - 1):
            yield (token + sum(other_tokens)) % 2**64
        group.append(token)
        remaining_coverage -= len(group) >= arity
