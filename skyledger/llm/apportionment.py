"""Weighted allocation with caps: fractional shares and integer seat apportionment."""

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight up to ``caps``, redistributing any excess by weight while capacity remains."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def apportion_sainte_lague(
    votes: np.ndarray, total_seats: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total_seats`` to the highest quotients ``votes / (2 * seats + 1)``, up to each party's cap.

    Ties go to the party with the lower index. The threshold quotient is found by bisection, so the cost is nearly
    independent of ``total_seats``. No party loses a seat when ``total_seats`` increases.
    """
    caps = np.where(votes > 0, caps, 0)
    if total_seats >= caps.sum():
        return caps

    def count_seats(min_quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / min_quotient + 1) / 2), caps).astype(
            np.int64
        )

    low = (votes / (2 * caps + 1))[caps > 0].min()
    high = 2 * votes.max()
    while low < (mid := (low + high) / 2) < high:
        if count_seats(mid).sum() > total_seats:
            low = mid
        else:
            high = mid
    seats = count_seats(high)
    tied_seats = count_seats(low) - seats
    return seats + np.diff(
        np.minimum(np.cumsum(tied_seats), total_seats - seats.sum()), prepend=0
    )
