"""A z-fast trie: a compacted trie whose nodes are found by hashes of a few of their depths.

A sequence is given by fingerprints of all its prefixes. Each compacted node covers the depths
behind its parent's end up to its own. It is entered in one hash table, under its prefix at the
two-fattest of these depths: the one with most zeros at the end of its binary form. A binary
search that probes two-fattest depths therefore finds where a sequence leaves the trie with a number
of look-ups that grows with the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


@dataclass(eq=False)
class Node:
    """A compacted node. path is a sequence that runs through it: prefixes[k] is the fingerprint of its first k items."""

    end: int
    prefixes: Sequence[int]
    path: object
    parent: Node | None
    children: dict[int, Node] = field(default_factory=dict)  #: by the fingerprint one item behind the end
    values: list = field(default_factory=list)  #: of the sequences that end here


class ZFastTrie:
    def __init__(self):
        self.root = Node(0, [0], None, None)
        self.handles: dict[int, Node] = {}
        self.depths = 0  #: nodes of the trie without compaction

    def _handle(self, node: Node) -> int:
        return node.prefixes[two_fattest(node.parent.end, node.end)]

    def locate(self, prefixes: Sequence[int]) -> Node:
        """The deepest node whose end is a prefix of the sequence, by fat binary search."""
        node, low, high = self.root, 0, len(prefixes) - 1
        while low < high:
            probe = two_fattest(low, high)
            found = self.handles.get(prefixes[probe])
            if found is None:
                high = probe - 1
            elif found.end < len(prefixes) and prefixes[found.end] == found.prefixes[found.end]:
                node, low = found, found.end
            else:
                return found.parent  # the sequence leaves the trie inside this node
        return node

    def insert(self, prefixes: Sequence[int], value: object, path: object = None) -> None:
        """Add a sequence with a value. prefixes begins with the fingerprint of no items."""
        node, last = self.locate(prefixes), len(prefixes) - 1
        if node.end < last:
            exit_node = node.children.get(prefixes[node.end + 1])
            if exit_node is None:
                node = self._add(node, last, prefixes, path)
            else:
                low, high = node.end + 1, min(exit_node.end, last)
                while low < high:  # items in common with the exit node
                    middle = (low + high + 1) // 2
                    if exit_node.prefixes[middle] == prefixes[middle]:
                        low = middle
                    else:
                        high = middle - 1
                node = self._split(exit_node, low)
                if low < last:
                    node = self._add(node, last, prefixes, path)
        node.values.append(value)

    def _add(self, parent: Node, end: int, prefixes: Sequence[int], path: object) -> Node:
        node = Node(end, prefixes, path, parent)
        parent.children[prefixes[parent.end + 1]] = node
        self.handles[self._handle(node)] = node
        self.depths += end - parent.end
        return node

    def _split(self, node: Node, at: int) -> Node:
        """A new node that ends at depth ``at``, inside the depths of node, between it and its parent."""
        del self.handles[self._handle(node)]
        upper = Node(at, node.prefixes, node.path, node.parent)
        node.parent.children[node.prefixes[node.parent.end + 1]] = upper
        upper.children[node.prefixes[at + 1]] = node
        node.parent = upper
        for changed in (upper, node):
            self.handles[self._handle(changed)] = changed
        return upper

    def from_leaves(self) -> Iterator[Node]:
        """All nodes, the root last and each node behind its children."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        return reversed(order)
