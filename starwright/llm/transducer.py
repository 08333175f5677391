"""A word-to-token-id lexicon stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the token id prefix common to all words reachable through it.
Emitting ids as early as possible lets words share states for common suffixes as well as for common
prefixes. The compiled form is a flat integer array that is memory-mapped and shared by all workers
on a machine.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, count, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

END_OF_WORD = 256
_NUM_LABELS = 257
_CELL_DTYPE = "<i8"


class Words(NamedTuple):
    """Byte strings stored as offsets and lengths into a single buffer."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, array: pa.LargeBinaryArray) -> "Words":
        """Create a zero-copy view of the words in an Arrow array."""
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(np.frombuffer(data, np.uint8), offsets[:-1], np.diff(offsets))


class TransducerOutput(NamedTuple):
    """Parallel arrays of word indices and token ids. Each word's ids are in order."""

    words: np.ndarray
    ids: np.ndarray


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of words to token ids into the contents of a lexicon file."""
    states: dict[tuple, int] = {}

    def build_state(
        suffixes: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        """Return the state's id. Deduplicating states bottom-up makes the automaton minimal."""
        arcs = []
        for label, group in groupby(suffixes, lambda entry: entry[0][depth]):
            branch = list(group)
            prefix = (
                commonprefix([ids for _, ids in branch]) if branch[1:] else branch[0][1]
            )
            remaining = [] if label == END_OF_WORD else branch
            arcs.append(
                (
                    label,
                    build_state(remaining, depth + 1, len(prefix)),
                    prefix[num_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    sorted_entries = sorted(
        ((*word, END_OF_WORD), tuple(ids)) for word, ids in entries.items()
    )
    root = build_state(sorted_entries, 0, 0)
    keys = [
        state * _NUM_LABELS + arc[0]
        for state, arcs in enumerate(states)
        for arc in arcs
    ]
    targets = [target for _, target, _ in chain.from_iterable(states)]
    outputs = [ids for _, _, ids in chain.from_iterable(states)]
    offsets = accumulate(map(len, outputs), initial=0)
    values = chain(
        [root, len(keys)], keys, targets, offsets, chain.from_iterable(outputs)
    )
    return np.fromiter(values, _CELL_DTYPE).tobytes()


class Transducer:
    """A compiled lexicon, memory-mapped from a file."""

    def __init__(self, path: str) -> None:
        values = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        self._root, num_arcs = values[:2]
        sections = np.split(values[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self._keys, self._targets, self._output_bounds, self._outputs = sections

    @property
    def state_count(self) -> int:
        """The number of states in the automaton. The root has the highest state id."""
        return int(self._root) + 1

    def translate(self, words: Words) -> tuple[np.ndarray, TransducerOutput]:
        """Return a mask of the words found in the lexicon, and their token ids.

        The lookup is vectorized: all words advance by one byte per iteration.
        """
        found = np.zeros(len(words.starts), bool)
        active = np.arange(len(found) if len(self._keys) else 0)
        states = np.full(len(active), self._root)
        words_by_depth, arcs_by_depth = [], []
        for depth in count():
            at_end = words.lengths[active] == depth
            labels = np.full(len(active), END_OF_WORD)
            labels[~at_end] = words.data[words.starts[active[~at_end]] + depth]
            keys = states * _NUM_LABELS + labels
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            words_by_depth.append(active[has_arc])
            arcs_by_depth.append(arcs[has_arc])
            found[active[has_arc & at_end]] = True
            active = active[has_arc & ~at_end]
            states = self._targets[arcs[has_arc & ~at_end]]
            if not len(active):
                break
        word_indices = np.concatenate(words_by_depth)
        arcs = np.concatenate(arcs_by_depth)
        return found, self._written(
            word_indices[found[word_indices]], arcs[found[word_indices]]
        )

    def _written(self, word_indices: np.ndarray, arcs: np.ndarray) -> TransducerOutput:
        starts = self._output_bounds[arcs]
        sizes = self._output_bounds[arcs + 1] - starts
        positions = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
            sizes.sum()
        )
        return TransducerOutput(
            np.repeat(word_indices, sizes), self._outputs[positions]
        )
