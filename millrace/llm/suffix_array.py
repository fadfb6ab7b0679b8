"""Suffix array construction with GSACA (Baier, "Linear-time Suffix Sorting", 2016), without recursion or renaming.

A group is a range of the final suffix array, identified by its start index, whose suffixes share a prefix. Phase 1
refines the groups until each holds the suffixes with the same longest Lyndon prefix. Phase 2 sorts each group
by the suffixes that follow those prefixes, which are smaller and therefore already sorted.
"""

import numpy as np

from millrace.llm.arrays import run_bounds


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group and its previous smaller suffix, or -1 if there is none.

    The empty suffix comes last in both lists and is the only member of group 0, so index -1 acts as a sentinel.
    """
    order = np.argsort(symbols, kind="stable")
    bounds = run_bounds(symbols[order])
    initial_groups = np.zeros(len(symbols) + 1, np.int64)
    initial_groups[order] = np.repeat(bounds[:-1] + 1, np.diff(bounds))
    group_ids = initial_groups.tolist()
    prev_smaller = [-1] * len(initial_groups)
    # `members` may hold stale entries for suffixes that moved to a higher group; `sizes` excludes them.
    sizes, members = [0] * len(initial_groups), {}
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        sizes[start + 1], members[start + 1] = end - start, order[start:end].tolist()

    for group in range(len(symbols), 0, -1):
        if not sizes[group]:
            continue
        child_counts = {}
        for suffix in members.pop(group):
            if group_ids[suffix] == group:
                parent = suffix - 1
                while group_ids[parent] >= group:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1

        # A parent's prefix is extended by this group's prefix once per child, so more children means a higher group.
        subgroups = {}
        for suffix, count in child_counts.items():
            if suffix >= 0:
                subgroups.setdefault((count, group_ids[suffix]), []).append(suffix)
        for (_, old_group), suffixes in sorted(subgroups.items(), reverse=True):
            sizes[old_group] -= len(suffixes)
            new_group = old_group + sizes[old_group]
            sizes[new_group], members[new_group] = len(suffixes), suffixes
            for suffix in suffixes:
                group_ids[suffix] = new_group
    return group_ids, prev_smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of an integer sequence's non-empty suffixes, in lexicographic order of the suffixes."""
    group_ids, prev_smaller = lyndon_groups(symbols)
    next_slot = list(range(len(group_ids)))
    order = [len(symbols)] * len(group_ids)
    for sorted_suffix in order:
        # Suffixes whose Lyndon prefix ends just before this one take their group's next slot and are marked as done.
        suffix = sorted_suffix - 1
        while group := group_ids[suffix]:
            order[next_slot[group]] = suffix
            next_slot[group] += 1
            group_ids[suffix] = 0
            suffix = prev_smaller[suffix]
    return np.array(order[1:], np.int64)
