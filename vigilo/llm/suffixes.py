"""Sorting strings with long common prefixes: deep-shallow sorting.

Multikey quicksort orders the strings by their first few bytes. Groups that
still agree then go into blind tries, which look at the bytes where strings
differ and compare a new string with one other only.
"""

from __future__ import annotations

#: Bytes that multikey quicksort looks at before blind tries take over.
SHALLOW = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings share at their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _blind_trie(strings: list[bytes], group: list[int]) -> list[int]:
    """``group`` in string order. Branches are ``(depth, children by byte)``, leaves lists of equal strings."""
    root: tuple[int, dict] | list[int] = [group[0]]
    for i in group[1:]:
        text, node = strings[i], root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(text[depth : depth + 1]) or next(iter(children.values()))
        other = strings[node[0]]
        if text == other:
            node.append(i)
            continue
        shared = common_prefix(text, other)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][text[node[0] : node[0] + 1]]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][text[shared : shared + 1]] = [i]
            continue
        branch = (shared, {other[shared : shared + 1]: node, text[shared : shared + 1]: [i]})
        if above is None:
            root = branch
        else:
            above[1][text[above[0] : above[0] + 1]] = branch
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo += [child for _, child in sorted(node[1].items(), reverse=True, key=lambda entry: entry[0])]
        else:
            order += node
    return order


def sorted_order(strings: list[bytes], known: int = 0) -> list[int]:
    """The places of ``strings`` in sorted order. The first ``known`` bytes of all are known to be equal."""
    order, todo = [], [(list(range(len(strings))), known)]
    while todo:
        group, depth = todo.pop()
        if len(group) == 1:
            order += group
        elif depth >= known + SHALLOW:
            order += _blind_trie(strings, group)
        elif group:
            pivot = strings[group[len(group) // 2]][depth : depth + 1]
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for i in group:
                byte = strings[i][depth : depth + 1]
                parts[(byte > pivot) - (byte < pivot) + 1].append(i)
            # A string that has ended equals all others that ended with it.
            equal = (parts[1], depth + 1 if pivot else known + SHALLOW)
            todo += [(parts[2], depth), equal, (parts[0], depth)]
    return order
