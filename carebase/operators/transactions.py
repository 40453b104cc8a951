"""Transaction semantics over a log of calls: commit, rollback and savepoints.

A transaction is the set of log rows sharing a transaction id, in sequence
order. Markers (savepoint, rollback_to, commit, rollback) decide which of its
other calls take effect:

* a ``rollback_to S`` undoes the calls after the latest savepoint named S
  before it; a rollback_to naming no earlier savepoint undoes nothing;
* the transaction committed when it has a commit and no rollback before it,
  rolled back when a rollback comes before any commit, and is open otherwise.

Undone calls are found without pairing calls with savepoints: each
rollback_to contributes +1 at its savepoint and -1 at itself, and a call is
undone exactly when the running sum of these marks before it is positive. The
running sum is computed over fixed ranges of sequence numbers, so even a
transaction with a huge number of calls is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carebase.operators.ranking import running_total

MARKERS = ["savepoint", "rollback_to", "commit", "rollback"]


def mark_undone(calls: DataFrame, txn: str = "txn_id", seq: str = "request_seq", kind: str = "call",
                name: str = "savepoint_name", out: str = "undone") -> DataFrame:
    """Add boolean ``out``: true for a transactional call undone by a rollback to a savepoint."""
    tx = calls.filter(F.col(txn).isNotNull())
    markers = tx.filter(F.col(kind).isin("savepoint", "rollback_to")).select(txn, seq, kind, name)
    by_name = Window.partitionBy(txn, name).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    targets = (markers.withColumn("_target", F.max(F.when(F.col(kind) == "savepoint", F.col(seq))).over(by_name))
               .filter((F.col(kind) == "rollback_to") & F.col("_target").isNotNull()))
    marks = (targets.select(txn, F.col("_target").alias(seq), F.lit(1).alias("_delta"))
             .unionByName(targets.select(txn, seq, F.lit(-1).alias("_delta")))
             .withColumn("_is_call", F.lit(False)))
    stream = (tx.select(txn, seq, F.lit(0).alias("_delta"), F.lit(True).alias("_is_call"))
              .unionByName(marks))
    undone = (running_total(stream, [txn], [seq, "_is_call"], "_delta", "_open")
              .filter("_is_call").select(seq, (F.col("_open") > 0).alias(out)))
    return (calls.join(undone, seq, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))))


def outcomes(calls: DataFrame, txn: str = "txn_id", seq: str = "request_seq", kind: str = "call",
             name: str = "savepoint_name") -> DataFrame:
    """One row per transaction: outcome (committed, rolled_back, open), effective
    calls (non-marker calls that survive savepoints) and last sequence number."""
    marked = mark_undone(calls.filter(F.col(txn).isNotNull()), txn, seq, kind, name)
    agg = marked.groupBy(txn).agg(
        F.min(F.when(F.col(kind) == "commit", F.col(seq))).alias("_commit"),
        F.min(F.when(F.col(kind) == "rollback", F.col(seq))).alias("_rollback"),
        F.count_if(~F.col(kind).isin(*MARKERS) & ~F.col("undone")).alias("effective_calls"),
        F.max(seq).alias("last_seq"))
    outcome = (F.when(F.col("_rollback").isNotNull()
                      & (F.col("_commit").isNull() | (F.col("_rollback") < F.col("_commit"))), F.lit("rolled_back"))
               .when(F.col("_commit").isNotNull(), F.lit("committed"))
               .otherwise(F.lit("open")))
    return agg.select(txn, outcome.alias("outcome"), "effective_calls", "last_seq")


def effective_calls(calls: DataFrame, txn: str = "txn_id", seq: str = "request_seq", kind: str = "call",
                    name: str = "savepoint_name") -> DataFrame:
    """The calls that take effect, markers left out: standalone calls, and calls of
    committed transactions that no rollback to a savepoint undid."""
    committed = outcomes(calls, txn, seq, kind, name).filter(F.col("outcome") == "committed").select(txn)
    marked = mark_undone(calls, txn, seq, kind, name).filter(~F.col(kind).isin(*MARKERS))
    standalone = marked.filter(F.col(txn).isNull())
    kept = (marked.filter(F.col(txn).isNotNull() & ~F.col("undone"))
            .join(committed, txn, "left_semi"))
    return standalone.unionByName(kept).drop("undone")
