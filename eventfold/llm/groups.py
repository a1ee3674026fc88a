"""Groups of rows inside a sorted partition, read a bounded number of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS_AT_ONCE = 500_000


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where a row differs in ``keys`` from the one before it."""
    differs = np.zeros(max(0, table.num_rows - 1), dtype=bool)
    for key in keys:
        column = table[key].to_numpy()
        differs |= column[1:] != column[:-1]
    return np.flatnonzero(differs) + 1


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows_at_once: int = ROWS_AT_ONCE) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups, and where their groups begin followed by the length.

    The partition must be sorted by ``keys`` (numbers without nulls).  A table
    has ``rows_at_once`` rows or little more, unless one group alone has more.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= rows_at_once:
            table = pa.Table.from_batches(held)
            starts = _changes(table, keys)
            if len(starts):
                cut = int(starts[-1])
                yield table.slice(0, cut), np.concatenate([[0], starts])
                held = table.slice(cut).to_batches()
                rows = table.num_rows - cut
    if rows:
        table = pa.Table.from_batches(held)
        yield table, np.concatenate([[0], _changes(table, keys), [table.num_rows]])
