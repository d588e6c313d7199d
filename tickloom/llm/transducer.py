"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the common output prefix of all words passing through it,
excluding ids that earlier arcs emitted. Emitting outputs as early as possible gives equivalent
states identical arcs, so they are deduplicated and words share suffixes as well as prefixes.

The automaton is stored as an Arrow file with one row per arc. Tasks memory-map the file instead of
loading it, so all workers on a machine share one copy.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.words import raw_bytes

# End-of-word sentinel, which avoids the need for a final-state flag. UTF-8 never uses this byte.
_END = 0xFF

# An arc's key is source state * 256 + input byte. The initial state has the highest id.
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Build and serialize a transducer from words to their ids. Words must be reasonably short."""
    states: dict[tuple, int] = {(): 0}

    def register_state(
        group: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Return the state for ``group`` after ``depth`` input bytes and ``n_emitted`` ids."""
        arcs = []
        for byte, members in itertools.groupby(group, lambda entry: entry[0][depth]):
            branch = list(members)
            common_prefix = os.path.commonprefix([ids for _, ids in branch])
            target = (
                0
                if byte == _END
                else register_state(branch, depth + 1, len(common_prefix))
            )
            arcs.append((byte, target, common_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    terminated = (
        (word.encode() + bytes([_END]), tuple(ids)) for word, ids in entries.items()
    )
    register_state(sorted(terminated), 0, 0)
    columns = [
        [state << 8 | byte for arcs, state in states.items() for byte, _, _ in arcs],
        [target for arcs in states for _, target, _ in arcs],
        [output for arcs in states for _, _, output in arcs],
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(pa.record_batch(columns, _ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str) -> None:
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.n_states = int(self._keys[-1] >> 8) + 1 if len(arcs) else 1

    def translate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and token ids for the accepted words.

        The traversal is vectorized, advancing all words by one byte per step.
        """
        content, offsets = raw_bytes(words)
        buffer = np.insert(content, offsets[1:], _END)
        starts = offsets[:-1] + np.arange(len(words))
        word_idx = np.arange(len(words) if len(self._keys) else 0)
        state = np.full(len(word_idx), self.n_states - 1)
        accepted = np.zeros(len(words), bool)
        traversed = [(word_idx[:0], word_idx[:0])]
        while len(word_idx):
            byte = buffer[starts[word_idx] + len(traversed) - 1]
            key = state.astype(np.int64) << 8 | byte
            arc = self._keys.searchsorted(key).clip(max=len(self._keys) - 1)
            has_arc = self._keys[arc] == key
            traversed.append((word_idx[has_arc], arc[has_arc]))
            accepted[word_idx[has_arc & (byte == _END)]] = True
            is_active = has_arc & (byte != _END)
            word_idx = word_idx[is_active]
            state = self._targets[arc[is_active]]
        word_idx, arc = map(np.concatenate, zip(*traversed))
        word_idx, outputs = word_idx[accepted[word_idx]], self._outputs.take(
            arc[accepted[word_idx]]
        )
        return (
            word_idx[pc.list_parent_indices(outputs).to_numpy()],
            outputs.flatten().to_numpy(),
        )
