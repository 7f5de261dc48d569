"""Where the session stream keeps what it writes, so that many small batches do not become many small files.

A batch goes to one of a few slots in the session table, each a partition of its own.  Every so often the slots are
merged into one partition, which is rewritten until it is large enough to be left alone.  A small record beside the table
says up to which batch the stream's sessions were merged, and where they are.  It is written last: until then readers
see the single batches, afterwards the merged ones, and at no time both.  Then the slots are used again, and a retried
batch that was merged before adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.sources import warehouse as W

SLOTS = 16
#: Sessions in a merged partition that is not rewritten again.
FULL_SESSIONS = 20_000_000


class SessionWrites:
    """The writes of one stream, named after its checkpoint, into a session table."""

    def __init__(self, spark: SparkSession, session_table: str, stream: str, merge_every: int = SLOTS):
        if not 1 <= merge_every <= SLOTS:
            raise ValueError(f"merge_every must be from 1 to {SLOTS}")
        self.spark, self.table, self.stream, self.merge_every = spark, session_table, stream, merge_every
        self.merged = W.last_merges(spark, session_table).get(stream, W.Merged())

    def write(self, sessions: DataFrame, batch_id: int) -> None:
        """Store the sessions of a batch, instead of any that an earlier try of it has left."""
        if batch_id <= self.merged.up_to:
            return
        if batch_id - self.merged.up_to > self.merge_every:
            self.merge(batch_id - 1)
        slot = f"stream-{self.stream}-{batch_id % SLOTS:02d}"
        W.replace_batch(sessions.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.table, slot)

    def merge(self, up_to: int) -> None:
        """Merge all batches up to ``up_to``, which must have been written."""
        rows, last_open = W.read_session_batches(self.spark, self.table), F.lit(self.merged.open)
        small = F.col("batch_key").startswith(f"stream-{self.stream}-") & (F.col("batch_id") <= up_to)
        full = [name for name in self.merged.live if name != self.merged.open]
        self._switch(rows.where(small | (F.col("batch_key") == last_open)).drop("batch_key"), up_to, full)

    def written(self) -> DataFrame:
        """All sessions of this stream."""
        ours = F.col("batch_key").rlike(f"^(stream|merged)-{self.stream}-")
        return W.read_session_batches(self.spark, self.table).where(ours).drop("batch_key")

    def rewrite(self, sessions: DataFrame, up_to: int) -> None:
        """Put ``sessions`` in place of all that batches up to ``up_to`` have written."""
        self._switch(sessions, up_to, [])

    def _switch(self, sessions: DataFrame, up_to: int, others: list[str]) -> None:
        """Write ``sessions`` to a free partition, which from then on holds the stream's sessions together with ``others``."""
        last = self.merged
        target = next(name for k in range(len(last.live) + 1) if (name := f"merged-{self.stream}-{k}") not in last.live)
        W.replace_batch(sessions.hint("rebalance"), self.table, target)  # into as few files as their size needs
        size = self.spark.read.parquet(f"{self.table.rstrip('/')}/batch_key={target}").count()
        self.merged = W.Merged(last.number + 1, up_to, target if size < FULL_SESSIONS else None, [*others, target])
        record = (self.stream, self.merged.number, up_to, self.merged.open, self.merged.live)
        row = self.spark.createDataFrame([record], W.MERGE_SCHEMA).coalesce(1)
        # the record before this one stays until the next merge
        W.replace_batch(row, W.merge_table(self.table), f"{self.stream}-{self.merged.number % 2}")
