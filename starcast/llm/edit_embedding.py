"""The randomised embedding of edit distance into Hamming distance by Chakraborty, Goldenberg and Koucký.

At each time step, a random walk emits the current character and then advances or stays, based on a random bit that
depends only on the time step and that character. All texts share the random bits. After an edit, two walks diverge
until they realign on matching text, and then emit the same output. So k edits change about k * k output positions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import splitmix64_mix, lengths_to_offsets
from starcast.llm.text import code_points

# A band is one 64-bit word of samples, each hashed to a byte.
SAMPLES_PER_BAND = 8

_RANDOM_TABLE_SIZE = 1 << 18
_CELLS_PER_BLOCK = 1 << 17
_MAX_BLOCK_STEPS = 4096
_MAX_TICKS = 1 << 40
_N_RECORDS = 96


@dataclass(frozen=True)
class EditEmbedding:
    """Fingerprints texts with ``n_walks`` independent full-text walks, each sampled into ``bands_per_walk`` bands."""

    n_walks: int = 4
    bands_per_walk: int = 4
    seed: int = 1

    def bands(self, texts: pa.Array) -> np.ndarray:
        """Compute the LSH bands of each non-null text as 64-bit words. Empty texts get all-zero bands."""
        chars, offsets = code_points(texts)
        n_samples = self.bands_per_walk * SAMPLES_PER_BAND
        non_empty = np.diff(offsets) > 0
        samples = np.zeros((len(texts), self.n_walks, n_samples), np.uint8)
        for walk, dwell_times in enumerate(self._stays(chars, offsets).T):
            arrivals = lengths_to_offsets(dwell_times)
            walk_starts = arrivals[offsets[:-1]][non_empty]
            walk_lengths = np.diff(arrivals[offsets])[non_empty]
            time_steps = self._sampled_ticks(walk_lengths, walk, n_samples)
            emitted = chars[
                np.searchsorted(arrivals, walk_starts[:, None] + time_steps, "right")
                - 1
            ]
            samples[non_empty, walk] = splitmix64_mix(
                time_steps << 21 | emitted
            ).astype(np.uint8)
        return samples.reshape(len(texts), self.n_walks * n_samples).view("<i8")

    def _random(self, stream_id: int, count: int) -> np.ndarray:
        """Generate random 64-bit words without a library RNG, so stored fingerprints stay valid across upgrades."""
        return splitmix64_mix(
            splitmix64_mix(np.array([self.seed << 16 | stream_id]))
            + np.arange(count, dtype=np.uint64)
        )

    def _stays(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute dwell times: the number of time steps each walk spends on each character.

        The random bits come from one circular table, indexed with a separate offset per character and per walk.
        Processing is vectorised across texts, sorted longest first, and advances one character per iteration.
        """
        advance_steps = np.flatnonzero(
            np.tile(self._random(0, _RANDOM_TABLE_SIZE) & np.uint64(1), 4)
        )
        time_steps = np.arange(3 * _RANDOM_TABLE_SIZE)
        dwell_table = (
            advance_steps[np.searchsorted(advance_steps, time_steps)] - time_steps + 1
        ).astype(np.uint8)
        char_offsets = (
            self._random(1, int(chars.max(initial=0)) + 1)
            % np.uint64(_RANDOM_TABLE_SIZE)
        ).astype(np.intp)

        order = np.argsort(-np.diff(offsets))
        cursors = offsets[:-1][order]
        ends = offsets[1:][order]
        times = np.tile(
            (self._random(2, self.n_walks) % np.uint64(_RANDOM_TABLE_SIZE)).astype(
                np.intp
            ),
            len(order),
        )
        # Each element packs a character's dwell times for all walks. The extra slot absorbs writes past a text's end.
        dwell_times = np.zeros(len(chars) + 1, f"V{self.n_walks}")
        while n_texts := np.count_nonzero(cursors < ends):
            cursors = cursors[:n_texts]
            ends = ends[:n_texts]
            times = times[: n_texts * self.n_walks] % _RANDOM_TABLE_SIZE
            n_steps = min(
                _CELLS_PER_BLOCK // len(times) + 1,
                _MAX_BLOCK_STEPS,
                ends[0] - cursors[0],
            )
            positions = cursors + np.arange(n_steps)[:, None]
            table_offsets = np.repeat(
                char_offsets[chars.take(positions, mode="clip")], self.n_walks, axis=1
            )
            block = []
            for step_offsets in table_offsets:
                block.append(dwell := dwell_table[step_offsets + times])
                times += dwell
            dwell_times[np.where(positions < ends, positions, len(chars))] = np.array(
                block
            ).view(dwell_times.dtype)
            cursors = cursors + n_steps
        return dwell_times[:-1].view(np.uint8).reshape(-1, self.n_walks)

    def _sampled_ticks(
        self, walk_lengths: np.ndarray, walk: int, n_samples: int
    ) -> np.ndarray:
        """Sample time steps uniformly for each walk length, so that similar lengths share most of their samples.

        Each sample uses reservoir sampling with a reservoir of size one: time step t replaces the current value
        with probability 1 / (t + 1).
        """
        uniform = (
            (self._random(3 + walk, _N_RECORDS * n_samples) >> np.uint64(11)) + 1
        ) / 2.0**53
        replacements = np.zeros((_N_RECORDS + 1, n_samples), np.int64)
        for i, draws in enumerate(uniform.reshape(_N_RECORDS, n_samples)):
            replacements[i + 1] = np.minimum((replacements[i] + 1) / draws, _MAX_TICKS)
        return np.column_stack(
            [
                steps[np.searchsorted(steps, walk_lengths) - 1]
                for steps in replacements.T
            ]
        )


def _common_prefix_length(
    left: str, left_start: int, right: str, right_start: int
) -> int:
    """Return the length of the common prefix of two strings, starting at the given offsets."""
    length = 0
    step = 1
    limit = min(len(left) - left_start, len(right) - right_start)
    while step := min(step, limit - length):
        if right.startswith(
            left[left_start + length : left_start + length + step], right_start + length
        ):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Uses Ukkonen's algorithm: for each edit count, track the furthest position in ``left`` reached on each diagonal.
    """
    target, furthest = len(right) - len(left), {0: -1}
    for n_edits in range(max_edits + 1):
        budget = max_edits - n_edits
        previous = furthest
        furthest = {}
        for diag in range(
            max(-n_edits, target - budget, -len(left)),
            min(n_edits, target + budget, len(right)) + 1,
        ):
            position = max(
                previous.get(diag - 1, -1),
                previous.get(diag, -2) + 1,
                previous.get(diag + 1, -2) + 1,
            )
            position = min(position, len(left), len(right) - diag)
            furthest[diag] = position + _common_prefix_length(
                left, position, right, position + diag
            )
        if furthest.get(target) == len(left):
            return True
    return False
