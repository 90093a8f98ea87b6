"""Counting quotient filters: how often each fingerprint occurs, in sorted runs of remainders.

The leading bits of a fingerprint, its quotient, name a run; the rest, its
remainder, stands in the run with a count. Fingerprints are thus held in order and
in full, so filters of any size merge into the exact filter of all their
fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class QuotientFilter:
    """Fingerprints of ``bits`` bits. ``runs`` is the number of remainders of each quotient."""

    bits: int
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, bits: int, counts: np.ndarray | None = None) -> QuotientFilter:
        """A filter with about one run per distinct fingerprint."""
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])
        counts = np.ones(len(ordered), dtype=np.int64) if counts is None else counts[order]
        counts = np.add.reduceat(counts, first) if len(first) else counts
        ordered = ordered[first]
        rest = np.uint64(bits - min(bits, int(len(ordered)).bit_length()))
        quotient = (ordered >> rest).astype(np.int64)
        runs = np.bincount(quotient, minlength=1 << (bits - int(rest)))
        return cls(bits, runs, ordered & np.uint64((1 << int(rest)) - 1), counts)

    def fingerprints(self) -> np.ndarray:
        """All distinct fingerprints in order."""
        rest = np.uint64(self.bits - (len(self.runs).bit_length() - 1))
        return (np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs) << rest) | self.remainders


def merge(filters: list[QuotientFilter]) -> QuotientFilter:
    """The filter of all fingerprints of ``filters``; their sorted remainders are merged and counts added."""
    fingerprints = np.concatenate([f.fingerprints() for f in filters])
    return QuotientFilter.build(fingerprints, filters[0].bits, np.concatenate([f.counts for f in filters]))
