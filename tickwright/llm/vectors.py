"""Reading columns of vectors into matrices inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable_vectors(batch: pa.RecordBatch, column: str = "embedding") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per vector length: the rows of a batch with a usable vector, and these as a double matrix.

    Null and empty vectors and those with a null or non-finite component are left out.
    """
    vectors = batch.column(column)
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    starts = vectors.offsets.to_numpy()[:-1]
    flat = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = flat[starts[rows][:, None] + np.arange(length)]
        fine = np.isfinite(found).all(axis=1)
        if fine.any():
            yield rows[fine], found[fine]
