"""Compile multiple regular expressions into one minimal DFA over UTF-8 bytes.

The patterns are converted to a position (Glushkov) automaton, determinized by subset construction
and minimized by partition refinement. The resulting DFA is stored as two arrays.

Patterns may use literals, escapes, ASCII character classes, ``.``, groups, ``|`` and greedy
quantifiers. Anchors, lookarounds and backreferences are unsupported and raise ``ValueError``.
"""

import functools
import math
import operator
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8, so no match can span it.
SEPARATOR = 0xFF
MAX_STATES = 2**16
MAX_PATTERNS = 63

_PIECE_BYTES = 4 * 1024 * 1024
_QUANTIFIER_PATTERN = r"[?*+]|\{(?:\d+|\d*,\d*)\}"
_TOKEN_PATTERN = re.compile(
    rf"(?P<refused>[$^]|\\[ABNUZbuz0-9]|\(\?(?!:)|(?:{_QUANTIFIER_PATTERN})[?+])|(?P<repeat>{_QUANTIFIER_PATTERN})"
    r"|\((?:\?:)?|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\?.",
    re.DOTALL,
)
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
# Lead bytes of two-, three- and four-byte UTF-8 sequences, and their continuation bytes.
_LEAD_BYTES = (range(0xC2, 0xE0), range(0xE0, 0xF0), range(0xF0, 0xF5))
_CONTINUATION_BYTES = range(0x80, 0xC0)


@dataclass(frozen=True)
class Automaton:
    """A DFA with next states in ``transitions[state, byte]`` and pattern masks in ``accepts``."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def accepting_places(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan ``data`` once and return each match's last byte offset and pattern bitmask."""
        offsets = [np.empty(0, np.int64)]
        pattern_masks = [self.accepts[:0]]
        state = self.start
        is_accepting = self.accepts != 0
        for chunk_start in range(0, len(data), _PIECE_BYTES):
            states = self._states_after(
                data[chunk_start : chunk_start + _PIECE_BYTES], state
            )
            match_indices = np.flatnonzero(is_accepting.take(states))
            offsets.append(chunk_start + match_indices)
            pattern_masks.append(self.accepts[states[match_indices]])
            state = int(states[-1])
        return np.concatenate(offsets), np.concatenate(pattern_masks)

    def longest_match(self, data: memoryview, start: int) -> tuple[int, int]:
        """Return the end offset and pattern bitmask of the longest match from ``start``."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = self.start
        dead_state = transitions[self.start, SEPARATOR]
        end, pattern_mask = start, 0
        for offset in range(start, len(data)):
            state = transitions[state, data[offset]]
            if state == dead_state:
                break
            if accepts[state]:
                end, pattern_mask = offset + 1, accepts[state]
        return end, pattern_mask

    def _states_after(self, data: np.ndarray, initial_state: int) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep from a speculative state. Each lane is
        then rescanned from its actual state until the two runs converge, usually in a few bytes.
        """
        size = len(data)
        lane_length = math.isqrt(len(data)) // 4 + 1
        padded = np.pad(data, (0, -size % lane_length))
        steps = np.ascontiguousarray(padded.reshape(-1, lane_length).T)
        speculative_states = np.empty(steps.shape, np.uint16)
        flat_transitions = self.transitions.ravel()
        state = np.full(steps.shape[1], initial_state, np.uint16)
        for step, row in zip(steps, speculative_states):
            state = flat_transitions.take(state.astype(np.intp) << 8 | step, out=row)
        states = speculative_states.T.flatten()[:size]
        transitions, state_view, byte_view = map(
            memoryview, (self.transitions, states, padded)
        )
        for lane_start in range(lane_length, size, lane_length):
            for offset in range(lane_start, size):
                actual_state = transitions[state_view[offset - 1], byte_view[offset]]
                if actual_state == state_view[offset]:
                    break
                state_view[offset] = actual_state
        return states


def compile_patterns(
    patterns: Sequence[re.Pattern], anchored: bool = True, backward: bool = False
) -> Automaton:
    """Build the minimal DFA that reports a match of pattern ``i`` in bit ``i``.

    Unless ``anchored`` is set, a match may start at any byte. A ``backward`` automaton reads the
    text in reverse. Patterns are interpreted with ``re.ASCII``, plus ``re.IGNORECASE`` if set.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(backward)
    entry = nfa.symbol([] if anchored else range(256))
    fragments = [nfa.pattern(pattern) for pattern in patterns]
    nfa.link(entry, nfa.choice([entry, *fragments]))
    return _minimize(*_determinize(nfa, [fragment.last for fragment in fragments]))


class _Term(NamedTuple):
    """A single-character pattern or a group's alternatives, with its repetition bounds."""

    atom: str | list[list["_Term"]]
    fewest: int = 1
    most: int | None = 1


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression, as bitsets."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


def _parse(tokens: Iterator[re.Match]) -> list[list[_Term]]:
    """Parse the alternatives up to the end of the current group."""
    branches: list[list[_Term]] = [[]]
    for token in tokens:
        text = token[0]
        if token["refused"]:
            raise ValueError(f"an automaton cannot match {text!r} in {token.string!r}")
        if text == ")":
            break
        if text == "|":
            branches.append([])
        elif token["repeat"]:
            bounds = _QUANTIFIER_SHORTHANDS.get(text, text)[1:-1].split(",")
            min_repeats = int(bounds[0] or 0)
            max_repeats = int(bounds[-1]) if bounds[-1] else None
            branches[-1][-1] = _Term(branches[-1][-1].atom, min_repeats, max_repeats)
        else:
            branches[-1].append(_Term(_parse(tokens) if text.startswith("(") else text))
    return branches


class _PositionAutomaton:
    """A Glushkov NFA with one state per byte set in the patterns, and a follow set per state."""

    def __init__(self, backward: bool):
        self.symbols: list[np.ndarray] = []
        self.follow: list[int] = []
        self._direction = -1 if backward else 1

    def pattern(self, pattern: re.Pattern) -> _Fragment:
        flags = pattern.flags & re.IGNORECASE | re.ASCII
        fragment = self._atom(_parse(_TOKEN_PATTERN.finditer(pattern.pattern)), flags)
        if fragment.may_be_empty:
            raise ValueError(f"{pattern.pattern!r} matches the empty text")
        return fragment

    def symbol(self, values: Sequence[int]) -> _Fragment:
        position_bit = 1 << len(self.symbols)
        self.symbols.append(np.isin(np.arange(256), values))
        self.follow.append(0)
        return _Fragment(position_bit, position_bit, False)

    def link(self, source: _Fragment, target: _Fragment) -> None:
        for position in _iter_set_bits(source.last):
            self.follow[position] |= target.first

    def choice(self, fragments: Sequence[_Fragment]) -> _Fragment:
        return _Fragment(*map(_bitset_union, zip(*fragments)))

    def _sequence(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments[:: self._direction]:
            self.link(combined, fragment)
            combined = _Fragment(
                combined.first | (fragment.first if combined.may_be_empty else 0),
                fragment.last | (combined.last if fragment.may_be_empty else 0),
                combined.may_be_empty and fragment.may_be_empty,
            )
        return combined

    def _term(self, term: _Term, flags: int) -> _Fragment:
        n_copies = max(term.fewest, 1) if term.most is None else term.most
        copies = [self._atom(term.atom, flags) for _ in range(n_copies)]
        if term.most is None:
            self.link(copies[-1], copies[-1])
        optional = [copy._replace(may_be_empty=True) for copy in copies[term.fewest :]]
        return self._sequence(copies[: term.fewest] + optional)

    def _atom(self, atom: str | list[list[_Term]], flags: int) -> _Fragment:
        if isinstance(atom, str):
            branches = [
                list(map(self.symbol, encoding))
                for encoding in _utf8_byte_sequences(atom, flags)
            ]
        else:
            branches = [[self._term(term, flags) for term in terms] for terms in atom]
        return self.choice(list(map(self._sequence, branches)))


def _utf8_byte_sequences(atom: str, flags: int) -> list[list[Sequence[int]]]:
    """Return the UTF-8 sequences that ``atom`` matches, each as the allowed values per byte."""
    if not atom.isascii():
        if atom.startswith("["):
            raise ValueError(f"the members of {atom} must be ASCII")
        return [[[byte] for byte in atom[-1].encode()]]
    matches = re.compile(atom, flags).fullmatch
    single_byte = [[value for value in range(128) if matches(chr(value))]]
    multi_byte = [
        [lead, *[_CONTINUATION_BYTES] * count]
        for count, lead in enumerate(_LEAD_BYTES, start=1)
    ]
    return [single_byte, *multi_byte] if matches("\u0100") else [single_byte]


def _determinize(
    nfa: _PositionAutomaton, last_sets: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    columns, byte_class = np.unique(
        np.array(nfa.symbols).T, axis=0, return_inverse=True
    )
    class_masks = [
        _bitset_union(1 << int(position) for position in np.flatnonzero(column))
        for column in columns
    ]
    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = _bitset_union(
            nfa.follow[position] for position in _iter_set_bits(subset)
        )
        targets = [reachable & mask for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"over {MAX_STATES} states are needed; use fewer counted repeats"
            )
        table.append([state_ids[target] for target in targets])
    accepts = [
        _bitset_union(
            bool(state & last_set) << bit for bit, last_set in enumerate(last_sets)
        )
        for state in subsets
    ]
    return np.array(table), np.array(accepts, np.int64), byte_class


def _minimize(
    table: np.ndarray, accepts: np.ndarray, byte_class: np.ndarray
) -> Automaton:
    """Minimize the DFA by partition refinement, starting from states grouped by accept mask."""
    group_ids, n_groups = accepts, 0
    while True:
        signatures = np.column_stack([group_ids, group_ids[table]])
        _, representatives, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_groups:
            transitions = np.ascontiguousarray(
                group_ids[table[representatives]][:, byte_class], np.uint16
            )
            return Automaton(transitions, accepts[representatives], int(group_ids[0]))
        n_groups = len(representatives)


def _bitset_union(sets: Iterable[int]) -> int:
    return functools.reduce(operator.or_, sets, 0)


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
