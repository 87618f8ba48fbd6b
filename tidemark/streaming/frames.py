"""State kept for buckets of keys instead of single keys.

Each key that Spark hands to a Python state function costs some milliseconds,
however few rows it has.  So keys share a bucket, whose open rows are one frame,
and a function works through all of a bucket's keys at once.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import send_by_value

BUCKETS = 256  # a running job's state depends on it
STORED = T.StructType([T.StructField("rows", T.BinaryType())])


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class OpenRows:
    """The frame of a bucket's open rows, and a timer for the first time at which one of them is due."""

    def __init__(self, handle):
        self.handle, self.state = handle, handle.getValueState("open", STORED)

    def get(self) -> pd.DataFrame | None:
        return pa.ipc.open_stream(bytes(self.state.get()[0])).read_pandas() if self.state.exists() else None

    def put(self, rows: pd.DataFrame, due: pd.Series) -> None:
        """Keep ``rows``; ``due`` has the times at which the bucket must be looked at again."""
        if not len(rows):
            self.state.clear()
            return
        table = pa.Table.from_pandas(rows, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        self.state.update((sink.getvalue().to_pybytes(),))
        if len(due):
            self.handle.registerTimer(int(due.min()))


send_by_value(__name__)
