"""Embedding columns as whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def whole_numbers(column: pa.Array, scale: int, size: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every component, and which rows are usable.

    Rows that are null or have null or non-finite components are not usable and
    hold zeros. Shorter vectors are filled up with zeros to ``size``, and
    results are kept within ``limit`` of zero, so that later sums are exact.
    """
    found, usable = np.zeros((len(column), size)), np.zeros(len(column), bool)
    for k, x in enumerate(column):
        if x.is_valid and not x.values.null_count:
            values = x.values.to_numpy()
            usable[k] = np.isfinite(values).all()
            if usable[k]:
                found[k, :len(values)] = values
    return np.clip(np.floor(found * scale), -limit, limit).astype(np.int64), usable
