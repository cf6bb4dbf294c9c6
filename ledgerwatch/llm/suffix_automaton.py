"""A generalised suffix automaton over words (Blumer et al., 1985).

It accepts exactly the word-level substrings of its items, using at most two states per word.
Streaming a text through it yields the longest matching substring ending at each word.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class BenchmarkItem(NamedTuple):
    """An item that matches any text containing ``window`` consecutive ``words`` from it."""

    name: str
    words: Sequence[bytes]
    window: int


class Matches(NamedTuple):
    """Matched spans as word offsets, matched item names, and the length of the longest match."""

    spans: list[tuple[int, int]]
    items: set[str]
    longest: int


class SuffixAutomaton:
    def __init__(self, items: Sequence[BenchmarkItem]):
        self._edges: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)
        self._shortest_window = min((item.window for item in items), default=1)
        self._windows = self._windows_by_state(items)

    def __len__(self) -> int:
        return len(self._edges)

    def scan(self, words: Sequence[bytes]) -> Matches:
        """Find every occurrence of every item window, in time linear in the text length."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        shortest_window = self._shortest_window
        spans, matched_name_sets = [], set()
        state = length = max_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state].get(word, 0)
            if not state:
                continue
            length += 1
            if length > max_length:
                max_length = length
            if length >= shortest_window:
                for window, names in self._windows[state]:
                    if window <= length:
                        spans.append((end - window, end))
                        matched_name_sets.add(names)
        return Matches(spans, set().union(*matched_name_sets), max_length)

    def _extend(self, last: int, word: bytes) -> int:
        """Return the state for ``last``'s longest substring plus ``word``, adding it if needed."""
        if word in self._edges[last]:
            return self._solid_successor(last, word)
        state = self._add({}, 0, self._lengths[last] + 1)
        for suffix in self._suffixes(last):
            if word in self._edges[suffix]:
                self._links[state] = self._solid_successor(suffix, word)
                break
            self._edges[suffix][word] = state
        return state

    def _solid_successor(self, state: int, word: bytes) -> int:
        """Return the successor on ``word``, cloning it if it also represents longer substrings."""
        successor = self._edges[state][word]
        length = self._lengths[state] + 1
        if self._lengths[successor] == length:
            return successor
        clone = self._add(dict(self._edges[successor]), self._links[successor], length)
        for suffix in self._suffixes(state):
            if self._edges[suffix].get(word) != successor:
                break
            self._edges[suffix][word] = clone
        self._links[successor] = clone
        return clone

    def _add(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self._edges.append(edges)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._edges) - 1

    def _suffixes(self, state: int) -> Iterator[int]:
        while state >= 0:
            yield state
            state = self._links[state]

    def _windows_by_state(
        self, items: Sequence[BenchmarkItem]
    ) -> list[tuple[tuple[int, frozenset], ...]]:
        """Map each state to the (length, item names) of windows that end its longest substring."""
        direct_windows = defaultdict(lambda: defaultdict(set))
        for name, words, window in items:
            state = 0
            for end, word in enumerate(words, 1):
                state = self._edges[state][word]
                while self._lengths[self._links[state]] >= window:
                    state = self._links[state]
                if end >= window:
                    direct_windows[state][window].add(name)
        windows = [()] * len(self)
        for state in sorted(range(1, len(self)), key=self._lengths.__getitem__):
            new_windows = (
                (window, frozenset(names))
                for window, names in direct_windows.get(state, {}).items()
            )
            windows[state] = (*windows[self._links[state]], *new_windows)
        return windows
