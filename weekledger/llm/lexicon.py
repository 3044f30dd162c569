"""Fuzzy term matching with a Levenshtein automaton intersected with a lexicon trie.

Each state is the set of trie nodes reachable from the characters read so far, with the minimum
edit distance to each. States are built lazily and cached, so matching a word costs one table
lookup per character, and most words are rejected after three or four.
"""

from collections.abc import Iterable
from typing import NamedTuple

STEM_WILDCARD = "*"
MAX_STATES = 20_000


class Match(NamedTuple):
    """The closest term to a word, and the edit distance between them."""

    distance: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the edit limit: 0 for stems and terms of up to 4 characters, 1 up to 8, else 2."""
    return 0 if term.endswith(STEM_WILDCARD) else min((len(term) - 1) // 4, 2)


class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed by any term in its subtree."""

    __slots__ = ("children", "term", "stem", "budget")

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.term = self.stem = None
        self.budget = 0


class _AutomatonState(NamedTuple):
    moves: dict
    nodes: dict[_TrieNode, int]
    match: Match | None


class TermMatcher:
    """Matches words against lowercase terms. A stem such as `abus*` matches by prefix."""

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        self._terms = frozenset(terms)
        for term in self._terms:
            node = self._root
            for char in term.removesuffix(STEM_WILDCARD):
                node.budget = max(node.budget, allowed_edits(term))
                node = node.children.setdefault(char, _TrieNode())
            node.budget = max(node.budget, allowed_edits(term))
            if term.endswith(STEM_WILDCARD):
                node.stem = term
            else:
                node.term = term
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, breaking ties lexicographically."""
        if word in self._terms:
            return Match(0, word)
        state = self._start
        for char in word:
            transitions, nodes, _ = state
            if not nodes:
                break
            state = transitions.get(char) or self._move(state, char)
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        if len(self._states) > MAX_STATES:
            self._forget()
        frontier = []
        for node, edits in state.nodes.items():
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                frontier += [
                    (next_node, edits + 1)
                    for next_node in (node, *node.children.values())
                ]
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Compute the deletion closure, prune nodes over budget, and resolve the state's match."""
        nodes = {}
        while frontier:
            node, edits = frontier.pop()
            if node.stem and not edits:
                return _AutomatonState({}, {}, Match(0, node.stem))
            if edits < nodes.get(node, node.budget + 1):
                nodes[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(nodes.items())
        if key not in self._states:
            candidates = [
                Match(edits, node.term) for node, edits in nodes.items() if node.term
            ]
            matches = [
                match
                for match in candidates
                if match.distance <= allowed_edits(match.term)
            ]
            self._states[key] = _AutomatonState({}, nodes, min(matches, default=None))
        return self._states[key]
