"""A double-array trie over byte strings (Aoe, 1989), with prefix search vectorized across all text positions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie where node ``n`` transitions on byte ``b`` to ``c = base[n] + b`` if ``check[c] == n``. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie using first-fit allocation for each node's children. Values must be non-negative."""
        occupied = bytearray(b"\1" * _ALPHABET_SIZE + bytes(_ALPHABET_SIZE))
        bases, checks, values = {}, {}, {}
        stack = [(0, 0, sorted(entries))]
        first_free = _ALPHABET_SIZE
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            cell = first_free = occupied.index(0, first_free)
            min_byte = min(children)
            while any(occupied[cell - min_byte + byte] for byte in children):
                cell = occupied.index(0, cell + 1)
            bases[node] = base = cell - min_byte
            occupied.extend(bytes(max(0, base + 2 * _ALPHABET_SIZE - len(occupied))))
            for byte, group in children.items():
                occupied[base + byte], checks[base + byte] = 1, node
                stack.append((base + byte, depth + 1, group))

        def to_dense_array(cells: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(cells)] = list(cells.values())
            return array

        return cls(
            to_dense_array(bases, 0),
            to_dense_array(checks, -1),
            to_dense_array(values, -1),
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key match. A match starting at ``i`` must end by ``limits[i]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        results = [(starts[:0], starts[:0], nodes[:0])]
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            exists = self.check[children] == nodes
            starts = starts[exists]
            nodes = children[exists]
            length = length + 1
            is_key = self.values[nodes] >= 0
            results.append(
                (starts[is_key], starts[is_key] + length, self.values[nodes[is_key]])
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*results)))
