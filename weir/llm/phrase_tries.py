"""Counting many phrases in texts at once with a trie in two arrays.

A state's children lie at its base plus their word's number, and every place names the state
it belongs to.  Following a word is then two array reads, which numpy does for all positions
of a text at once, one word further at each level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

TRIED = 2_048
"""Free places looked at together when a state's children are placed; fewer for large families."""


@dataclass
class PhraseTrie:
    """roots: where the phrases of each language start; phrase: the number of the phrase that ends in a state, or -1."""

    roots: dict[str, int]
    numbers: dict[bytes, int]
    base: np.ndarray
    parent: np.ndarray
    phrase: np.ndarray
    longest: int

    def states(self, starts: np.ndarray, words: np.ndarray) -> Iterator[np.ndarray]:
        """The states reached from every position after one word, two words and so on; ``words`` holds numbers, 0 for none."""
        place, state = np.arange(len(words)), starts
        for _ in range(self.longest):
            place, state = place[inside := place < len(words)], state[inside]
            following = self.base[state] + words[place]
            known = (words[place] > 0) & (self.parent[following] == state)
            place, state = place[known] + 1, following[known]
            yield state


def _place_children(children: list[np.ndarray], used: int, widest: int) -> tuple[np.ndarray, int]:
    """A base for every state so that no two children share a place, and how many places there are.

    Large families come first; each takes the first gap that fits it.  Single children fill what is left.
    """
    bases = np.zeros(len(children), np.int64)
    free = np.ones(used + sum(map(len, children)) + 2 * widest + TRIED, bool)
    free[:used] = False
    top = start = used
    order = sorted(range(len(children)), key=lambda state: -len(children[state]))
    for state in order:
        own = children[state]
        if len(own) < 2:
            break
        if len(free) < top + 2 * widest + TRIED:
            free = np.concatenate([free, np.ones(len(free), bool)])
        from_here = start
        while True:
            gaps = from_here + np.flatnonzero(free[from_here : from_here + TRIED])[: 1 + 100 * TRIED // len(own)]
            fits = np.flatnonzero(free[gaps[:, None] - own[0] + own].all(1)) if len(gaps) else gaps
            if len(fits):
                break
            from_here += TRIED
        bases[state] = gaps[fits[0]] - own[0]
        free[bases[state] + own] = False
        top = max(top, int(bases[state] + own[-1]) + 1)
        while not free[start : start + TRIED].any():
            start += TRIED
    single = [state for state in order if len(children[state]) == 1]
    gaps = np.flatnonzero(free[: top + len(single)])[: len(single)]
    if single:
        bases[single] = gaps - np.array([children[state][0] for state in single])
        top = max(top, int(gaps[-1]) + 1)
    return bases, top


def build_trie(phrases: Iterable[tuple[str, bytes]]) -> PhraseTrie:
    """The trie of (language, phrase) pairs, words separated by one space; phrases are numbered in order."""
    numbers: dict[bytes, int] = {}
    roots: dict[str, int] = {}
    nodes: dict[tuple[int, int], int] = {}
    ends, longest = [], 0
    paths = [(lang, phrase.split(b" ")) for lang, phrase in phrases]
    for lang, _ in paths:
        roots.setdefault(lang, len(roots))
    for lang, words in paths:
        node = roots[lang]
        for word in words:
            node = nodes.setdefault((node, numbers.setdefault(word, len(numbers) + 1)), len(roots) + len(nodes))
        ends.append(node)
        longest = max(longest, len(words))
    families: dict[int, list[int]] = defaultdict(list)
    for node, number in nodes:
        families[node].append(number)
    children = [np.array(sorted(families.get(node, ())), np.int64) for node in range(len(roots) + len(nodes))]
    bases, top = _place_children(children, len(roots), len(numbers))
    edges = np.array([(node, number, child) for (node, number), child in nodes.items()], np.int64).reshape(-1, 3)
    places = np.arange(len(children))
    places[edges[:, 2]] = bases[edges[:, 0]] + edges[:, 1]
    base, parent, phrase = (np.full(top + len(numbers) + 1, fill, np.int32) for fill in (0, -1, -1))
    base[places] = bases
    parent[places[edges[:, 2]]] = places[edges[:, 0]]
    phrase[places[ends]] = np.arange(len(ends))
    return PhraseTrie(roots, numbers, base, parent, phrase, longest)
