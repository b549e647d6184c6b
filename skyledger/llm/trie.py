"""A double-array trie (Aoe, 1989) with vectorized prefix search from many text positions at once."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which byte ``b`` transitions from state ``s`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is state 0. ``value`` holds the id of the key that ends at each state, or -1 for non-terminal states.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, key_to_id: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys, using first-fit allocation to choose each state's base."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * _ALPHABET)
        search_from = dict.fromkeys(range(1, _ALPHABET + 1), 0)
        stack = [(0, 0, sorted(key_to_id))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = key_to_id[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            occupied += bytes(
                max(occupied.rindex(1) + 2 * _ALPHABET - len(occupied), 0)
            )
            # Skip gaps that were already rejected for a state with the same number of children.
            slot, min_byte = occupied.index(0, search_from[len(children)]), min(
                children
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            search_from[len(children)], base[state] = slot, slot - min_byte
            for byte, child_keys in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, child_keys))

        def to_dense(entries: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied) + _ALPHABET, fill_value, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(value, -1))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each key length, yield the starts, stops and ids of keys matching at ``starts`` within ``limits``."""
        states = np.zeros(len(starts), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            length += 1
            has_transition = self.check[next_states] == states
            key_ids = self.value[next_states]
            matched = np.flatnonzero(has_transition & (key_ids >= 0))
            yield starts[matched], starts[matched] + length, key_ids[matched]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = next_states[active]
