"""Phrase counts of one task in a trie of word ids with hash containers."""

from __future__ import annotations

from collections.abc import Iterator

WORD = 4  # bytes of a word's id in a phrase, highest first, so that phrases sort by their words


class PhraseTrie:
    """Counts phrases of ``length`` words.

    The trie branches by word.  Below its branches lie hash containers with
    what follows; one that outgrows ``burst`` entries is replaced by a branch for
    each next word.  When the trie holds ``most`` entries, ``spill`` gives away
    its largest subtrees until half of that is left.
    """

    def __init__(self, length: int, burst: int = 1 << 12, most: int = 600_000) -> None:
        self._leaf = (length - 1) * WORD  # below the last branch only one word is left
        self._burst, self._most = burst, most
        self._root: dict[bytes, Container | Branch] = {}
        self._sizes: dict[bytes, int] = {}  # entries in the subtree of each first word
        self.entries = 0

    def add(self, phrase: bytes, count: int) -> None:
        branch: Branch = self._root
        depth = WORD
        first = word = phrase[:WORD]
        below = branch.get(word)
        while isinstance(below, Branch):
            branch, word = below, phrase[depth : depth + WORD]
            depth += WORD
            below = branch.get(word)
        if below is None:
            below = branch[word] = Container()
        rest = phrase[depth:]
        before = len(below)
        below[rest] = below.get(rest, 0) + count
        if len(below) > before:
            self.entries += 1
            self._sizes[first] = self._sizes.get(first, 0) + 1
            if before >= self._burst and depth < self._leaf:
                branch[word] = _burst(below)

    @property
    def full(self) -> bool:
        return self.entries >= self._most

    def spill(self, everything: bool = False) -> list[tuple[bytes, int]]:
        """Take out whole subtrees, the largest first; returns their phrases and
        counts in order."""
        left = 0 if everything else self._most // 2
        taken = []
        for word in sorted(self._sizes, key=self._sizes.get, reverse=True):
            if self.entries <= left:
                break
            self.entries -= self._sizes.pop(word)
            taken.append(word)
        return [entry for word in sorted(taken) for entry in _in_order(self._root.pop(word), word)]


class Container(dict):
    """The counts of what follows a prefix."""


class Branch(dict):
    """Containers and further branches by the next word."""


def _burst(container: Container) -> Branch:
    branch = Branch()
    for rest, count in container.items():
        branch.setdefault(rest[:WORD], Container())[rest[WORD:]] = count
    return branch


def _in_order(node: Container | Branch, prefix: bytes) -> Iterator[tuple[bytes, int]]:
    for key in sorted(node):
        if isinstance(node, Branch):
            yield from _in_order(node[key], prefix + key)
        else:
            yield prefix + key, node[key]
