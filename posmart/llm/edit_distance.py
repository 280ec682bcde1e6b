"""Banded bit-parallel edit distance (Myers, 1999, in the diagonal form of Hyyrö, 2003)."""

from __future__ import annotations

from bisect import bisect_left


def within_edits(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``.

    Only the 2 * limit + 1 diagonals around the main diagonal can affect the result. Each maps to one
    bit of the bit vectors that encode a column of the distance matrix as deltas between adjacent cells.
    """
    shorter, longer = sorted((first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(shorter, longer)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]

    band_mask = (1 << 2 * limit + 1) - 1
    bottom_row_bit = 1 << 2 * limit
    final_diagonal_bit = 1 << limit + distance
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    # Map each character to its match mask within the band and the column where that mask was last updated.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(shorter)):
        if column + limit < len(longer):
            mask, last_column = char_masks.get(longer[column + limit], (0, column))
            char_masks[longer[column + limit]] = (
                mask >> column - last_column | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks.get(shorter[column], (0, column))
        matches = mask >> column - last_column
        diag_zero = (
            ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal_bit:
            distance += 1
            if distance > limit:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        vert_pos = (diag_zero & vert_pos | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _common_prefix_length(shorter: str, longer: str) -> int:
    return bisect_left(
        range(1, len(shorter) + 1),
        True,
        key=lambda size: not longer.startswith(shorter[:size]),
    )
