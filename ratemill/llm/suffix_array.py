"""Suffix array construction by induced sorting, and permuted longest common prefix (PLCP) arrays.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009), and the PLCP follows Kärkkäinen, Manzini and
Puglisi (2009). An induction pass may only read slots that are already filled, so it advances in
batches: everything up to the next empty slot is processed in one vectorized operation.
"""

import numpy as np

from ratemill.llm.ragged import lengths_to_offsets, concat_ranges

_EMPTY = -1
_SHORTEST_LOOK, _LONGEST_WAVE = 1 << 11, 1 << 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. `text` must be under 2**31 bytes."""
    symbols = np.zeros(len(text) + 1, np.int32)
    symbols[:-1] = text
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in `suffixes`.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Only irreducible values are computed directly, eight bytes at a time.
    """
    size = len(text)
    phi = np.full(size, size, np.int32)
    phi[suffixes[1:]] = suffixes[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (phi[1:] != phi[:-1] + 1) | (text[:-1] != text[phi[1:] - 1])

    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=1)
    positions = np.arange(size, dtype=np.int32)
    match_end = np.zeros(size, np.int32)
    for batch_start in range(0, size, _LONGEST_WAVE):
        starts = batch_start + np.flatnonzero(
            is_irreducible[batch_start : batch_start + _LONGEST_WAVE]
        )
        pos = starts
        prev_pos = phi[starts].astype(np.int64)
        while len(starts):
            diff_bits = uint64_view[pos] ^ uint64_view[prev_pos]
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            step = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
            match_end[starts] = pos + step
            active = np.flatnonzero(step == 8)
            starts = starts[active]
            pos = pos[active] + 8
            prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_end) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. `symbols` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    substring_order = _induced_sort(symbols, is_s_type, lms_positions)
    substring_order = substring_order.compress(is_lms.take(substring_order))
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    all_unique = ranks.max() + 1 == len(ranks)
    suffix_order = (
        substring_order if all_unique else lms_positions.take(_sort_suffixes(ranks))
    )
    return _induced_sort(symbols, is_s_type, suffix_order)


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). Equal-symbol runs take their last one's type."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    ties = np.flatnonzero(symbols[:-1] == symbols[1:])
    last_ties = np.flatnonzero(np.diff(ties, append=-1) != 1)
    run_ends = np.repeat(ties[last_ties] + 1, np.diff(last_ties, prepend=-1))
    is_s_type[ties] = is_s_type[run_ends]
    return is_s_type


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS (leftmost S-type) substring, in text order."""
    by_position = np.zeros(len(symbols), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position.take(sorted_lms)
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    for batch_start in range(1, len(sorted_lms), _LONGEST_WAVE):
        same_length = batch_start + np.flatnonzero(
            ~is_new_rank[batch_start : batch_start + _LONGEST_WAVE]
        )
        sizes = lengths[same_length]
        pos = concat_ranges(sorted_lms[same_length], sizes)
        prev_pos = pos + np.repeat(
            sorted_lms[same_length - 1] - sorted_lms[same_length], sizes
        )
        mismatches = np.flatnonzero(symbols.take(pos) != symbols.take(prev_pos))
        is_new_rank[
            same_length[
                np.searchsorted(lengths_to_offsets(sizes), mismatches, "right") - 1
            ]
        ] = True
    by_position[sorted_lms] = np.cumsum(is_new_rank, dtype=np.int32)
    return by_position.take(lms_positions)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the ordered LMS suffixes.

    Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes. A left-to-right
    pass induces the L-type from the LMS suffixes, and a right-to-left pass induces the S-type from
    the L-type.
    """
    sub_bucket_sizes = np.bincount(
        2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
    )
    sub_bucket_offsets = lengths_to_offsets(sub_bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)

    # Position 0 induces nothing, so it is the placeholder for slots that the first pass skips.
    slots = is_s_slot.astype(np.int32) + _EMPTY
    heads = sub_bucket_offsets[1::2].copy()
    for batch_start in range(0, len(lms_suffixes), _LONGEST_WAVE):
        batch = lms_suffixes[batch_start : batch_start + _LONGEST_WAVE]
        _append_to_buckets(slots, heads, symbols.take(batch), batch)
    _induce_pass(slots, sub_bucket_offsets[:-1:2].copy(), symbols * ~is_s_type)

    slots[1:][is_s_slot[1:]] = _EMPTY
    slots = slots[::-1].copy()
    _induce_pass(slots, len(symbols) - sub_bucket_offsets[2::2], symbols * is_s_type)
    return slots[::-1]


def _induce_pass(slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray) -> None:
    """For each suffix i in `slots`, append suffix i - 1 to its bucket, unless that bucket is 0."""
    cursor, lookahead = 0, _SHORTEST_LOOK
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY:
            batch = batch[:min_index]
        cursor += len(batch)
        lookahead = min(max(2 * len(batch), _SHORTEST_LOOK), _LONGEST_WAVE)
        predecessors = batch - 1
        target_buckets = buckets.take(predecessors)
        (induced,) = (target_buckets != 0).nonzero()
        if len(induced):
            _append_to_buckets(
                slots, heads, target_buckets.take(induced), predecessors.take(induced)
            )


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
):
    """Write `suffixes` at the heads of their `buckets`, preserving order, and advance the heads."""
    indices = np.arange(len(buckets))
    keys = buckets * np.int64(_LONGEST_WAVE) + indices
    keys.sort()
    buckets = keys >> _LONGEST_WAVE.bit_length() - 1
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    group_starts = boundaries[:-1]
    counts = boundaries[1:] - boundaries[:-1]
    group_buckets = buckets.take(group_starts)
    group_heads = heads.take(group_buckets)
    slots[(group_heads - group_starts).repeat(counts) + indices] = suffixes.take(
        keys & _LONGEST_WAVE - 1
    )
    heads[group_buckets] = group_heads + counts
