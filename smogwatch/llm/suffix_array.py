"""Suffix arrays by grouping suffixes on their Lyndon prefixes, in linear time.

The first phase starts from one group per symbol and goes through the groups
from the largest down.  Every suffix of a group looks up the last smaller
suffix before it; those found are moved to new groups just above their own,
since the group's string now continues theirs.  In the second phase each
suffix, taken in order, places the ones that end where it starts, which needs no
renaming and no recursion.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in ascending order; an end counts as smaller than any symbol."""
    members: list[list[int]] = []
    group_of = [0] * len(symbols)
    by_symbol = defaultdict(list)
    for place, symbol in enumerate(symbols):
        by_symbol[symbol].append(place)
    for symbol in sorted(by_symbol):
        for place in by_symbol[symbol]:
            group_of[place] = len(members)
        members.append(by_symbol[symbol])

    # Groups form a chain in ascending order; -1 ends it.
    above = [*range(1, len(members)), -1] if members else []
    below = [*range(-1, len(members) - 1)]
    previous = [-1] * len(symbols)
    done = [False] * len(symbols)
    order = []
    group = len(members) - 1
    while group >= 0:
        # Places that have moved on to another group are still listed in their old one.
        current = [place for place in members[group] if group_of[place] == group]
        if current:
            order.append((group, len(current)))
            followers: dict[int, int] = {}
            for place in current:
                before = place - 1
                while before >= 0 and done[before]:
                    before = previous[before]
                previous[place] = before
                done[place] = True
                if before >= 0:
                    followers[before] = followers.get(before, 0) + 1
            _move_up(followers, members, group_of, above, below)
        group = below[group]
    return _place_suffixes(order, group_of, previous)


def _move_up(followers: dict[int, int], members: list[list[int]], group_of: list[int],
             above: list[int], below: list[int]) -> None:
    """Put places followed by more copies of the current string above those with fewer."""
    split: dict[tuple[int, int], list[int]] = {}
    for place, copies in followers.items():
        split.setdefault((-copies, group_of[place]), []).append(place)
    for (_, parent), places in sorted(split.items()) if len(split) > 1 else split.items():
        places.sort()
        new, upper = len(members), above[parent]
        members.append(places)
        above.append(upper)
        below.append(parent)
        above[parent] = new
        if upper >= 0:
            below[upper] = new
        for place in places:
            group_of[place] = new


def _place_suffixes(order: list[tuple[int, int]], group_of: list[int], previous: list[int]) -> list[int]:
    """Sort the suffixes within their groups; ``order`` lists groups and sizes from the largest down."""
    free, end = {}, len(group_of)
    for group, size in order:
        end -= size
        free[group] = end
    result = [-1] * len(group_of)
    placed = [False] * len(group_of)
    at, start = -1, len(group_of)
    while True:
        place = start - 1
        while place >= 0 and not placed[place]:
            group = group_of[place]
            result[free[group]] = place
            free[group] += 1
            placed[place] = True
            place = previous[place]
        at += 1
        if at == len(result):
            return result
        start = result[at]
