"""The directory of an extendible hash table (Fagin et al. 1979).

A key's leading bits select a slot. A bucket with local depth n holds the keys that share an n-bit
prefix, so it spans a contiguous range of slots. Its id is that prefix with a leading 1 bit.
"""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 63
MAX_DEPTH = 22


@dataclass(frozen=True)
class Directory:
    """Maps each slot to its bucket's local depth and latest generation (0 if never written)."""

    depths: np.ndarray
    generations: np.ndarray

    @classmethod
    def of_buckets(cls, bucket_ids: np.ndarray, generations: np.ndarray) -> "Directory":
        """Build a directory from bucket ids that together cover the whole key space."""
        depths = np.frexp(bucket_ids)[1].astype(np.int64) - 1
        slot_counts = 1 << (depths.max() - depths)
        order = np.argsort(bucket_ids * slot_counts)
        return cls(
            *(
                np.repeat(values[order], slot_counts[order])
                for values in (depths, generations)
            )
        )

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.depths).bit_length() - 1

    def buckets(self, slots: np.ndarray | None = None) -> np.ndarray:
        """Return the bucket id for each of ``slots``, or for all slots by default."""
        slots = np.arange(len(self.depths)) if slots is None else slots
        return (slots + len(self.depths)) >> (self.depth - self.depths[slots])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the first slot of each key's bucket."""
        slots = keys >> (KEY_BITS - self.depth)
        suffix_bits = self.depth - self.depths[slots]
        return slots >> suffix_bits << suffix_bits

    def loads(self, histogram: np.ndarray) -> np.ndarray:
        """Return each slot's bucket load from a key histogram with at least one bin per slot."""
        suffix_bits = len(histogram).bit_length() - 1 - self.depths
        first_bins = (self.buckets() << suffix_bits) - len(histogram)
        cumulative_loads = np.concatenate([[0], np.cumsum(histogram)])
        return (
            cumulative_loads[first_bins + (1 << suffix_bits)]
            - cumulative_loads[first_bins]
        )

    def split(self, histogram: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits ``capacity`` or reaches the histogram's resolution.

        Splitting a bucket that occupies a single slot requires doubling the directory.
        """
        directory = self
        while True:
            depths = directory.depths
            generations = directory.generations
            should_split = (directory.loads(histogram) > capacity) & (
                1 << depths < len(histogram)
            )
            if not should_split.any():
                return directory
            depths = depths + should_split
            if depths.max() > directory.depth:
                depths = np.repeat(depths, 2)
                generations = np.repeat(generations, 2)
            directory = Directory(depths, generations)
