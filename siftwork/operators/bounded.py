"""Size checks applied before a table is inlined into a query plan or broadcast to the executors."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from siftwork.sources.storage import checkpoint

MAX_NARROW_ROWS = 500_000

_MAX_BYTES = 32 << 20
_MAX_BROADCAST_ROWS = 10_000


def collect_table_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` if it fits in ``max_rows`` and 32 MB, else return None. Fetches at most ``max_rows + 1`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows and table.nbytes <= _MAX_BYTES else None


def collect_rows_if_small(df: DataFrame, max_rows: int) -> list[tuple] | None:
    """Like ``collect_table_if_small``, but return a list of row tuples."""
    table = collect_table_if_small(df, max_rows)
    return (
        None
        if table is None
        else list(zip(*(column.to_pylist() for column in table.columns)))
    )


def broadcast_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate ``df`` and mark it for broadcast if it is small; otherwise return it as is, to be shuffled.

    Spark only detects that an aggregate is small after it has also shuffled the other side of the join.
    """
    table = collect_table_if_small(df, max_rows)
    return (
        df
        if table is None
        else broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def checkpoint_for_join(df: DataFrame, max_rows: int = MAX_NARROW_ROWS) -> DataFrame:
    """Checkpoint an expensive DataFrame of narrow, fixed-width rows and choose a join hint from its row count.

    Uses a broadcast join up to ``max_rows`` and a shuffle hash join above that, regardless of Spark's size estimate.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df.hint("shuffle_hash")
