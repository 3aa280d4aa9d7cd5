"""Sorted rows in pieces that keep rows of equal key together, for work on whole groups in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any key."""
    return np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])[: len(keys[0])]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches sorted by `key`, cut anew so that no two hold the same key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.flatnonzero(group_starts(keys))[-1])
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)
