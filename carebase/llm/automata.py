"""Probabilistic automata learned from example strings by merging states of their prefix tree."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

END = ""
# Symbols: digits, letters of hexadecimal numbers and other letters, in either case; marks stand for themselves.
_CLASSES = str.maketrans({**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"},
                          **{c: "A" for c in "ABCDEF"}, **{c: "g" for c in "ghijklmnopqrstuvwxyz"},
                          **{c: "G" for c in "GHIJKLMNOPQRSTUVWXYZ"}})
_CLASS_BITS = {"0": math.log2(10), "a": math.log2(6), "A": math.log2(6), "g": math.log2(20), "G": math.log2(20)}
_UNSEEN_BITS = 12.0
# Ordinary strings: after a symbol four in five go on with its kind, one in twenty each end or turn to another kind.
_KINDS = {"0": "digit", "a": "lower", "g": "lower", "A": "upper", "G": "upper"}
_STAY_BITS, _TURN_BITS = -math.log2(0.8), -math.log2(0.05)
# Of the letters in plain text, about a third are a to f; marks are taken as one of six.
_SHARE_BITS = {"0": 0.0, "a": -math.log2(0.32), "A": -math.log2(0.32), "g": -math.log2(0.68), "G": -math.log2(0.68)}


def ordinary_bits(text: str) -> float:
    """Minus the binary logarithm of the text's likelihood as a word, number or name, whatever the documents hold."""
    last, bits = None, _TURN_BITS
    for symbol in symbols(text):
        kind = _KINDS.get(symbol, "mark")
        bits += _SHARE_BITS.get(symbol, math.log2(6)) + _CLASS_BITS.get(symbol, 0)
        bits += 2 if last is None else _STAY_BITS if kind == last else _TURN_BITS
        last = kind
    return bits


def symbols(text: str) -> str:
    """What all likelihoods are computed from; strings with equal symbols have equal ones."""
    return text.translate(_CLASSES)


class Automaton:
    """States with counted moves; strings get likelihoods from the shares of the moves they take."""

    def __init__(self) -> None:
        self.moves: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]

    def _add(self, text: str, times: int) -> None:
        state = 0
        for symbol in text:
            self.moves[state][symbol] += times
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.moves.append(Counter())
            state = self.next[state][symbol]
        self.moves[state][END] += times

    def _alike(self, a: int, b: int, strictness: float) -> bool:
        """Hoeffding bounds allow both states, and all that follows them, to be the same."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.moves[a].total(), self.moves[b].total()
            if not n or not m:
                continue
            bound = strictness * (n ** -0.5 + m ** -0.5)
            if bound < 1 and any(abs(self.moves[a][s] / n - self.moves[b][s] / m) > bound
                                 for s in self.moves[a].keys() | self.moves[b].keys()):
                return False
            todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the automaton from ``into`` on."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.moves[into] += self.moves[state]
            for symbol, child in self.next[state].items():
                if symbol in self.next[into]:
                    todo.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    @classmethod
    def learn(cls, examples: Iterable[str], alpha: float = 0.05) -> Automaton:
        """Build the prefix tree of ``examples``, then merge each state into the first settled one it is alike to."""
        tree = cls()
        for text, times in sorted(Counter(x.translate(_CLASSES) for x in examples).items()):
            tree._add(text, times)
        strictness = math.sqrt(0.5 * math.log(2 / alpha))
        settled, known = [0], {0}
        while True:
            open_ = [(s, symbol, child) for s in settled for symbol, child in tree.next[s].items() if child not in known]
            if not open_:
                return tree
            source, symbol, state = max(open_, key=lambda x: (tree.moves[x[2]].total(), x[1], -x[2]))
            match = next((s for s in settled if tree._alike(s, state, strictness)), None)
            if match is None:
                settled.append(state)
                known.add(state)
            else:
                tree.next[source][symbol] = match
                tree._fold(match, state)

    def bits(self, text: str) -> float:
        """Minus the binary logarithm of the text's likelihood."""
        state, bits = 0, 0.0
        for symbol in [*text.translate(_CLASSES), END]:
            moves = self.moves[state] if state is not None else None
            if moves and moves[symbol]:
                bits += math.log2(moves.total() / moves[symbol]) + _CLASS_BITS.get(symbol, 0)
                state = self.next[state].get(symbol)
            else:
                bits += _UNSEEN_BITS
                state = 0
        return bits
