"""Suffix arrays by linear grouping."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``symbols`` in lexicographic order; a suffix's own prefix comes before it.

    Suffixes start out grouped by their first symbol. Groups are taken in descending order.
    When one is taken, all its suffixes share their longest Lyndon prefix, and each is
    followed to the nearest earlier suffix in a lower group: that one's prefix grows by
    the group's, as often as it repeats, and moves up into a group of its own, just above
    its old one. Once all groups stand, a suffix's rank in its group is that of the suffix
    after its Lyndon prefix, which is smaller and thus already placed.
    """
    n = len(symbols)
    if not n:
        return []
    found: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        found.setdefault(symbol, []).append(i)
    members = [found[symbol] for symbol in sorted(found)]
    size = [1] * len(members)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * n
    for g, those in enumerate(members):
        for i in those:
            group[i] = g
    taken = [False] * n
    before = [-1] * n
    order = []
    g = len(members) - 1
    while g >= 0:
        those = members[g] = [i for i in members[g] if group[i] == g]
        for i in those:
            taken[i] = True
        times: dict[int, int] = {}
        for i in those:  # in ascending order, so that the way back from each earlier one is known
            j = i - 1
            while j >= 0 and taken[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j in sorted(times):
            moves.setdefault((-times[j], group[j]), []).append(j)
        for (repeats, old), moved in sorted(moves.items()):  # those that repeat it most end up highest
            new = len(members)
            members.append(moved)
            size.append(size[old] - repeats * size[g])
            lower.append(old)
            higher.append(higher[old])
            lower[higher[old]] = new
            higher[old] = new
            for j in moved:
                group[j] = new
        order.append(g)
        g = lower[g]
    # The suffixes whose Lyndon prefix ends where another suffix starts follow it in rank.
    waiting: list[list[int]] = [[] for _ in range(n + 1)]
    for i in range(n):
        waiting[i + size[group[i]]].append(i)
    placed: list[list[int]] = [[] for _ in members]
    for i in waiting[n]:
        placed[group[i]].append(i)
    out = []
    for g in reversed(order):
        for i in placed[g]:  # grows while it is read, where a prefix repeats
            out.append(i)
            for j in waiting[i]:
                placed[group[j]].append(j)
    return out


def common_prefixes(symbols: Sequence[int], suffixes: Sequence[int]) -> list[int]:
    """How many symbols each suffix shares with the one before it in ``suffixes``; 0 for the first."""
    n = len(symbols)
    rank = [0] * n
    for r, i in enumerate(suffixes):
        rank[i] = r
    shared, same = [0] * n, 0
    for i in range(n):
        if rank[i]:
            j = suffixes[rank[i] - 1]
            while i + same < n and j + same < n and symbols[i + same] == symbols[j + same]:
                same += 1
            shared[rank[i]] = same
            same = max(0, same - 1)
        else:
            same = 0
    return shared
