"""Python functions of single rows over Arrow columns, with few Python objects at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def row_function(make: Callable[..., object], kind: pa.DataType, rows: int = 128) -> Callable[..., Column]:
    """The column function that gives ``make`` of the values of each row.

    A batch may hold thousands of long texts or pictures.  It stays in Arrow's compact form,
    and only ``rows`` rows at a time become Python objects.
    """

    def values(column: pa.Array, start: int) -> np.ndarray:
        return column.slice(start, rows).to_numpy(zero_copy_only=False)

    def work(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), rows)
        made = [pa.array([make(*row) for row in zip(*(values(c, start) for c in columns))], kind) for start in starts]
        return pa.concat_arrays(made) if made else pa.array([], kind)

    return F.arrow_udf(work, from_arrow_type(kind))
