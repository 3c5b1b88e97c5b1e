"""Per-client state update for the purchase stream, run in Python workers.

The module is registered to be pickled by value, so workers need only pandas,
not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

STATE_SCHEMA = "first_day int, last_day int, lines long, days binary"
CHANGE_SCHEMA = "client_id long, first_day int, last_day int, purchase_days long, purchase_lines long"


def fold_client(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Fold one client's new purchase days, chunk by chunk, into its state.

    State: first and last purchase day (days since 1970-01-01), purchase
    lines, and the set of purchase days as a bitmap whose bit ``i`` is day
    ``first_day + i`` (about 92 bytes for two years of days). An earlier day
    than any seen shifts the bitmap, so arrival order does not matter.
    """
    if state.exists:
        first, last, lines, packed = state.get
        days = int.from_bytes(packed, "little")
    else:
        first, last, lines, days = None, None, 0, 0
    for chunk in chunks:
        for value in chunk["day"].unique():
            day = int(value)
            if first is None:
                first, last, days = day, day, 0
            elif day < first:
                days <<= first - day
                first = day
            last = max(last, day)
            days |= 1 << (day - first)
        lines += len(chunk)
    packed = days.to_bytes(max(1, (days.bit_length() + 7) // 8), "little")
    state.update((first, last, lines, packed))
    yield pd.DataFrame({"client_id": [key[0]], "first_day": [first], "last_day": [last],
                        "purchase_days": [days.bit_count()], "purchase_lines": [lines]})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
