"""Merge the sketches of one vertex bucket, excluding bits already covered by hubs.

Sketches are passed between tasks in a sparse encoding: a list of nonzero 16-bit words, each packed
with its index in the high bits. A profile is a vertex's hop distance from every hub. Vertices with
the same profile have the same covered bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from edgewalk.functions.blocks import as_lists

WORD_BITS = 16

PROFILES_SCHEMA = (
    "bucket BIGINT, vertices ARRAY<BIGINT>, profile_of ARRAY<INT>, profiles ARRAY<INT>"
)
STATE_SCHEMA = (
    "vertex BIGINT, older ARRAY<INT>, fresh ARRAY<INT>, rare ARRAY<INT>, change INT"
)
GROWTH_SCHEMA = "vertex BIGINT, hops INT, bits INT, bits_before INT"

_NO_PATH = 1 << 30


def single_bit_sql(bit_expr: str) -> str:
    """Return a SQL expression for a sparse sketch with only the given bit set."""
    shifted_index = f"shiftleft(int({bit_expr} DIV {WORD_BITS}), {WORD_BITS})"
    return f"array({shifted_index} | shiftleft(1, {bit_expr} % {WORD_BITS}))"


class HubSketches:
    """Per-step hub sketches, built from the step at which each bit arrives (NaN if never)."""

    def __init__(self, arrival_steps: np.ndarray):
        self._depth = int(np.nan_to_num(arrival_steps).max())
        is_set = arrival_steps[:, None, :] <= np.arange(-1, self._depth + 1)[:, None]
        self._sketches = np.packbits(is_set, axis=2, bitorder="little").view("<u2")
        self._hubs, _num_steps, self._words = self._sketches.shape

    def profiles(self, levels: pa.Table) -> pa.Table:
        """Pack one bucket's ``(vertex, hubs, hops)`` rows into a single ``PROFILES_SCHEMA`` row."""
        vertex, hub_masks, hops = (
            levels[name].to_numpy() for name in ("vertex", "hubs", "hops")
        )
        vertices, row_idx = np.unique(vertex, return_inverse=True)
        hub_distances = np.full((len(vertices), self._hubs), _NO_PATH, np.int32)
        for hub in range(self._hubs):
            reached_idx = np.flatnonzero(hub_masks >> hub & 1)
            hub_distances[row_idx[reached_idx], hub] = hops[reached_idx]
        profiles, profile_ids = np.unique(
            hub_distances.view(f"V{hub_distances[0].nbytes}")[:, 0], return_inverse=True
        )
        arrays = vertices, profile_ids.astype(np.int32), profiles.view(np.int32)
        columns = [levels["bucket"][:1], *(pa.array([values]) for values in arrays)]
        return pa.table(columns, ["bucket", "vertices", "profile_of", "profiles"])

    def merge(self, hops: int, bucket: pa.Table, rows: pa.Table) -> pa.Table:
        """Merge ``(vertex, words, is_held)`` into ``STATE_SCHEMA`` rows after ``hops`` steps.

        ``rare`` holds the ``fresh`` bits that are not in the first hub's one-hop sketch.
        ``change`` is the number of bits a vertex gains, minus those now covered by hubs.
        """
        vertices, profile_ids, profiles = self._unpack(bucket)
        active_vertices, row_idx = np.unique(
            rows["vertex"].to_numpy(), return_inverse=True
        )
        word_lists = rows["words"].combine_chunks()
        words = word_lists.flatten().to_numpy()
        lengths = word_lists.value_lengths().to_numpy()
        incoming, existing = buffer = np.zeros(
            (2, len(active_vertices), self._words), np.uint16
        )
        offsets = (
            rows["is_held"].to_numpy() * len(active_vertices) + row_idx
        ) * self._words
        flat_idx = offsets.repeat(lengths) + (words >> WORD_BITS)
        np.bitwise_or.at(buffer.reshape(-1), flat_idx, words.astype(np.uint16))

        active_profile_ids, profile_idx = np.unique(
            profile_ids[vertices.searchsorted(active_vertices)], return_inverse=True
        )
        uncovered = (~self._covered(profiles[active_profile_ids], hops))[profile_idx]
        old_bits = existing & uncovered
        new_bits = incoming & uncovered & ~existing
        rare_bits = new_bits & ~self._sketches[0].take(2, axis=0, mode="clip")
        columns = [
            active_vertices,
            *map(_to_list_array, (old_bits, new_bits, rare_bits)),
            _count_set_bits(old_bits | new_bits) - _count_set_bits(existing),
        ]
        return pa.table(columns, ["vertex", "older", "fresh", "rare", "change"])

    def count_bits(
        self, max_hops: float, bucket: pa.Table, changes: pa.Table
    ) -> pa.Table:
        """Sum ``(vertex, hops, change)`` deltas and hub coverage into ``GROWTH_SCHEMA`` rows."""
        vertices, profile_ids, profiles = self._unpack(bucket)
        vertex, hops, change = (
            changes[name].to_numpy() for name in ("vertex", "hops", "change")
        )
        max_hub_hops = profiles[profiles < _NO_PATH].max(initial=0) + self._depth
        steps = range(min(max(max_hub_hops, hops.max(initial=0)), max_hops) + 1)
        bit_counts = np.zeros((len(vertices), len(steps) + 1), np.int32)
        bit_counts[vertices.searchsorted(vertex), hops + 1] = change
        bit_counts = bit_counts.cumsum(axis=1, dtype=np.int32)
        for step in steps:
            bit_counts[:, step + 1] += _count_set_bits(self._covered(profiles, step))[
                profile_ids
            ]
        row_idx, hops = np.nonzero(np.diff(bit_counts))
        columns = [
            vertices[row_idx],
            hops.astype(np.int32),
            bit_counts[row_idx, hops + 1],
            bit_counts[row_idx, hops],
        ]
        return pa.table(columns, ["vertex", "hops", "bits", "bits_before"])

    def _unpack(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vertices, profile_ids, profiles = (
            bucket[name][0].values.to_numpy()
            for name in ("vertices", "profile_of", "profiles")
        )
        return vertices, profile_ids, profiles.reshape(-1, self._hubs)

    def _covered(self, profiles: np.ndarray, hops: int) -> np.ndarray:
        """Return, per profile, the bits propagated through a hub within ``hops`` edges."""
        covered = np.zeros((len(profiles), self._words), np.uint16)
        for sketches, hub_distances in zip(self._sketches, profiles.T):
            covered |= sketches.take(hops + 1 - hub_distances, axis=0, mode="clip")
        return covered


def _count_set_bits(sketches: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches.view(np.uint64)).sum(axis=1, dtype=np.int32)


def _to_list_array(sketches: np.ndarray) -> pa.ListArray:
    flat_idx = np.flatnonzero(sketches != 0)
    row_idx, word_idx = np.divmod(flat_idx, sketches.shape[1])
    words = word_idx << WORD_BITS | sketches.reshape(-1)[flat_idx]
    return as_lists(row_idx, len(sketches), words.astype(np.int32))
