"""Join strategy.

The term registry is joined with every post, so its side is broadcast, but
only after its row count is checked against a bound: the check reads at most
``max_rows + 1`` rows. Beyond the bound the join is left to the planner,
which picks a sort-merge join (adaptive execution may still switch to a
broadcast once measured sizes are known, and splits skewed partitions).

Other small sides (the stop list in an anti join, per-term budgets) carry no
hint: Spark broadcasts a side only while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and re-checks measured sizes at run
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes, that the planner ships whole to every task.
BROADCAST_THRESHOLD_BYTES = 10 * 1024 * 1024
# Rows up to which the registry's token table is broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
