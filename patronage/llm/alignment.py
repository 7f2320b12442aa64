"""Banded alignment of two integer sequences."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_FIRST_BAND = 256
_CELLS_PER_BLOCK = 2**22


def within_edit_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    first, second = _strip_common_prefix(first, second)
    shorter, longer = sorted(_strip_common_prefix(first[::-1], second[::-1]), key=len)
    if len(longer) <= max_edits:
        return True
    min_edits = max(
        len(longer) - len(shorter), int(np.isin(longer, shorter, invert=True).sum())
    )
    if min_edits > max_edits:
        return False
    # Long, similar texts align within a narrow band, so the full width is tried last.
    band = min(max(_FIRST_BAND, 2 * (len(longer) - len(shorter))), max_edits)
    while _banded_edit_distance(longer, shorter, band) > max_edits:
        if band == max_edits:
            return False
        band = min(4 * band, max_edits)
    return True


def _strip_common_prefix(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    length = min(len(first), len(second))
    prefix_length = np.append(first[:length] != second[:length], True).argmax()
    return first[prefix_length:], second[prefix_length:]


def _banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise an upper bound.

    Uses Myers' bit-parallel algorithm on the diagonals reachable within ``band`` edits. The bit vectors ``vp``
    and ``vn`` mark the +1 and -1 vertical deltas in a column of the DP matrix, below a cell of value ``top_score``.
    """
    length_diff = len(longer) - len(shorter)
    margin = (band - length_diff) // 2
    width = length_diff + 2 * margin + 1
    band_mask = (1 << width) - 1
    high_bit = 1 << (width - 1)
    top_score, vn = margin + 1, (2 << margin) - 1
    vp = band_mask ^ vn
    for match_mask in _band_match_masks(longer, shorter, margin, width):
        top_score += 1 + (vp & 1) - (vn & 1)
        vp, vn = (vp >> 1) | high_bit, vn >> 1
        diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = ((vn | ~(diag_zero | vp)) << 1) | 1
        hn = (diag_zero & vp) << 1
        vp = (hn | ~(diag_zero | hp)) & band_mask
        vn = diag_zero & hp & band_mask
    valid_rows_mask = (2 << (length_diff + margin)) - 1
    return (
        top_score
        + (vp & valid_rows_mask).bit_count()
        - (vn & valid_rows_mask).bit_count()
    )


def _band_match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """For each item of ``shorter``, yield a bitmask of the matching positions within its band in ``longer``."""
    _, codes = np.unique(np.concatenate([longer, shorter]), return_inverse=True)
    padded = np.full(len(longer) + 2 * margin, -1, np.int32)
    padded[margin : margin + len(longer)] = codes[: len(longer)]
    bands = sliding_window_view(padded, width)
    items = codes[len(longer) :, None].astype(np.int32)
    rows_per_block = max(1, _CELLS_PER_BLOCK // width)
    row_bytes = (width + 7) // 8
    for start in range(0, len(items), rows_per_block):
        block = slice(start, start + rows_per_block)
        bits = np.packbits(
            bands[block] == items[block], axis=1, bitorder="little"
        ).tobytes()
        yield from [
            int.from_bytes(bits[i : i + row_bytes], "little")
            for i in range(0, len(bits), row_bytes)
        ]
