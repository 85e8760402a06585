"""BBHash minimal perfect hashing with about three bits per key (Limasset, Rizk, Chikhi and Peterlongo, 2017).

At each level, keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move on to
the next, smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it. Each key is
represented by two independent 64-bit hashes.
"""

import numpy as np

from wickline.llm.arrays import lengths_to_offsets, splitmix64

# Each level places over a third of its keys, so only duplicate keys remain after this many levels.
MAX_LEVELS = 200

_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)])


class PerfectHash:
    """Maps the ``n`` keys it was built from one-to-one onto the slots ``0 .. n - 1``."""

    def __init__(self, level_bits: np.ndarray, bits: np.ndarray):
        self._level_bits = level_bits
        self._bits = bits
        self._set_before = lengths_to_offsets(_POPCOUNT_TABLE[bits])

    @classmethod
    def build(cls, hash1: np.ndarray, hash2: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given keys, which must be distinct."""
        levels = [np.empty(0, bool)]
        while len(hash1):
            if len(levels) > MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = -(-len(hash1) // 8) * 8
            positions = _places(hash1, hash2, len(levels) - 1, size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            hash1, hash2 = hash1[collided], hash2[collided]
        level_bits = np.array([len(level) for level in levels[1:]], "<u4")
        return cls(level_bits, np.packbits(np.concatenate(levels), bitorder="little"))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        return cls(
            np.frombuffer(data, "<u4", data[0], 1),
            np.frombuffer(data, np.uint8, offset=1 + 4 * data[0]),
        )

    def to_bytes(self) -> bytes:
        """Serialize as the level count, followed by the level sizes and the packed bits."""
        return (
            bytes([len(self._level_bits)])
            + self._level_bits.tobytes()
            + self._bits.tobytes()
        )

    def slots(self, hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
        """Return each key's slot, using three probes on average. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(hash1), -1)
        pending = np.arange(len(hash1))
        level_start = 0
        for level, size in enumerate(self._level_bits.tolist()):
            byte, bit = np.divmod(
                level_start + _places(hash1[pending], hash2[pending], level, size), 8
            )
            is_set = (self._bits[byte] >> bit) & 1 == 1
            ranks = (
                self._set_before[byte]
                + _POPCOUNT_TABLE[self._bits[byte] & ((1 << bit) - 1)]
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
            if not len(pending):
                break
        return slots


def _places(hash1: np.ndarray, hash2: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        splitmix64(hash1 ^ splitmix64(hash2 + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)
