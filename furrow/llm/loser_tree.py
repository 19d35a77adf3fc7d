"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge runs sorted in ascending order. The merge is stable: ties are broken by run index.

    Each internal node stores the loser of its comparison. When the winning run advances, only the comparisons on
    its leaf-to-root path are repeated, so each item costs one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(run: int, other: int) -> bool:
        if heads[run] is _EXHAUSTED or heads[other] is _EXHAUSTED:
            return heads[other] is _EXHAUSTED
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
