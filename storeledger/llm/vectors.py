"""Reading embedding vectors as whole numbers, so that results do not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole components beyond this count as this, so that sums of products of up to 2,048 of them fit 64 bits.
LARGEST = 2**26


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def whole_components(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """One row of ``width`` integers per vector: ``floor(scale * x)`` of each component; short vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(scale * flat), -LARGEST, LARGEST).astype(np.int64)
    found = np.zeros((len(lengths), width), dtype=np.int64)
    found[np.arange(width) < lengths[:, None]] = whole
    return found
