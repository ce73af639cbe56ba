"""Words of whole text columns as 64-bit codes, without a Python object for each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Longer words are hashed one by one.
SHORT_BYTES = 16
#: Text looked at together, roughly; one longer text stays whole.
PIECE_BYTES = 2_000_000

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with every bit depending on all bits; different codes stay different."""
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ codes >> np.uint64(29)


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> list[slice]:
    """Stretches of neighbouring texts that take about ``size`` bytes each."""
    taken = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(taken)) + 1).tolist(), len(texts)]
    return [slice(first, last) for first, last in zip(cuts, cuts[1:]) if first < last]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, where each word begins and ends in them, and each
    text's number of words.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 3
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & (data - np.uint8(9) > 4)
    inside[-1] = False
    begins, ends = inside.copy(), ~inside
    begins[1:] &= ~inside[:-1]
    ends[1:] &= inside[:-1]
    ends[0] = False
    # Words also end where their text does.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    edges = edges[inside[edges] & inside[edges - 1]]
    begins[edges] = ends[edges] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return data, begins, ends, np.diff(np.searchsorted(begins, offsets))


def span_codes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes in each span; equal bytes have equal codes."""
    import xxhash
    padded = np.concatenate([data, np.zeros(SHORT_BYTES, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    sizes = ends - begins
    codes = eights[begins].view("<u8").reshape(-1) & _LOW_BYTES[np.minimum(sizes, 8)]
    codes = mixed(codes + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    more = np.flatnonzero(sizes > 8)
    rest = eights[begins[more] + 8].view("<u8").reshape(-1) & _LOW_BYTES[np.minimum(sizes[more] - 8, 8)]
    codes[more] = mixed(codes[more] * np.uint64(0x94D049BB133111EB) + rest)
    for i in np.flatnonzero(sizes > SHORT_BYTES).tolist():
        codes[i] = xxhash.xxh64_intdigest(data[begins[i]:ends[i]])
    return codes


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in a row, and each text's number of words."""
    data, begins, ends, counts = word_spans(texts)
    return span_codes(data, begins, ends), counts
