"""Feature bundling: store the bin indices of several slots in a single byte.

Adjacent slots, especially those of one categorical feature, have few distinct bin combinations. A
bundle dictionary-encodes each example's combination. The encoding is lossless, and building a
histogram takes one addition per example and bundle instead of one per example and slot.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from holdfast.models.branches import BINS

_MAX_BUNDLE_CODES = 256


@dataclass(frozen=True)
class FeatureBundles:
    """One row of `codes` per bundle, plus each slot's bundle index and code-to-bin lookup table."""

    codes: np.ndarray
    bundle_of: np.ndarray
    bin_of: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> FeatureBundles:
        """Greedily bundle slots while their codes fit in a byte. `bins` has one row per slot."""
        codes = [np.zeros(bins.shape[1], np.intp)]
        slot_to_bundle = []
        for slot_bins in bins:
            combined_codes = BINS * codes[-1] + slot_bins
            is_present = np.bincount(combined_codes) > 0
            if is_present.sum() <= _MAX_BUNDLE_CODES:
                codes[-1] = (is_present.cumsum() - 1).take(combined_codes)
            else:
                codes.append(slot_bins.astype(np.intp))
            slot_to_bundle.append(len(codes) - 1)
        code_to_bin = np.zeros((len(bins), _MAX_BUNDLE_CODES), np.uint8)
        for slot, bundle in enumerate(slot_to_bundle):
            code_to_bin[slot, codes[bundle]] = bins[slot]
        return cls(np.array(codes, np.uint8), np.array(slot_to_bundle), code_to_bin)

    def bins(self, slot: int) -> np.ndarray:
        """Return each example's bin index for the given slot."""
        codes = self.codes[self.bundle_of[slot]].tobytes()
        return np.frombuffer(codes.translate(self.bin_of[slot].tobytes()), np.uint8)

    def take(self, indices: np.ndarray) -> FeatureBundles:
        """Select the examples at the given indices."""
        return replace(self, codes=self.codes.take(indices, axis=1))

    def sums(
        self, values: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Sum per-example values by group, slot and bin."""
        offsets = _MAX_BUNDLE_CODES * group_ids.astype(np.intp)
        code_sums = np.zeros(
            (len(self.codes), num_groups, _MAX_BUNDLE_CODES), values.dtype
        )
        for bundle_sums, codes in zip(code_sums, self.codes):
            np.add.at(bundle_sums.ravel(), offsets + codes, values)
        flat_idx = (BINS * np.arange(len(self.bin_of))[:, None] + self.bin_of).ravel()
        bin_sums = np.zeros((num_groups, len(self.bin_of), BINS), values.dtype)
        for group, group_sums in enumerate(bin_sums):
            np.add.at(
                group_sums.ravel(), flat_idx, code_sums[self.bundle_of, group].ravel()
            )
        return bin_sums
