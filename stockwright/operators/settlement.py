"""Settle requests in parallel with first-come, first-served semantics.

A request posts changes to accounts, such as the available units of a product in a warehouse. It
is accepted if none of its checked postings takes an account below zero, given all requests
accepted before it; otherwise it has no effect. `settle` produces exactly the same result as
sequential processing, using four strategies to keep every task small:

* Accounts that cannot be overdrawn are filtered out with one aggregation (`contested`).
* Requests that share no account are partitioned into separate queues, and a queue of bounded
  length is processed sequentially by one task.
* In longer queues, running sums give lower and upper bounds on the balance at each posting.
  This decides most requests in parallel, across all executors.
* If the bounds decide too few, a queue is split into connected components of accounts linked by
  requests. For components that are still too large, the earlier half is settled first. Fewer
  accounts are depleted in half the time, so each half is much cheaper than the whole.

Postings have the `TURN_KEY` and `ACCOUNT_KEY` columns plus: `change`, the amount added; `balance`,
the account balance at that turn, excluding pending postings; and `checked`, whether the request
requires the resulting balance to be non-negative.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.components import connected_components
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.operators.ordered import MAX_SLICES, with_window_columns, running_sum
from stockwright.session import QUEUE_ROWS
from stockwright.sources.scratch import materialize, row_count

# Two bigints that identify a request and define the processing order.
TURN_KEY = ["turn", "tie"]
# `measure` is the quantity being tracked; `subject_id` is the product or order it belongs to.
ACCOUNT_KEY = ["warehouse_id", "subject_id", "measure"]
POSTING_COLUMNS = [*TURN_KEY, *ACCOUNT_KEY, "change", "balance", "checked"]
# Queues and accounts are identified by hashes. A collision is harmless: it only merges two queues.
_PENDING_COLUMNS = ["queue", *POSTING_COLUMNS]

# Repeat the bounds pass as long as it leaves at most this fraction of the postings pending.
_PROGRESS_THRESHOLD = 0.6
_MEDIAN_SAMPLE_SIZE = 1000
_POSTINGS_PER_TASK = 50_000
_DECISIONS_PER_BATCH = 10_000


def _debit() -> Column:
    return F.least("change", F.lit(0))


def _credit() -> Column:
    return F.greatest("change", F.lit(0))


def contested(postings: DataFrame) -> DataFrame:
    """Return postings to accounts where a balance check could fail if every debit were applied."""
    min_checked_balance = F.min(F.when(F.col("checked"), F.col("balance") + _credit()))
    at_risk = (
        postings.groupBy(ACCOUNT_KEY)
        .agg((min_checked_balance + F.sum(_debit())).alias("lowest"))
        .where(F.col("lowest") < 0)
    )
    return join_skewed_to_aggregate(
        postings, at_risk.select(ACCOUNT_KEY), ACCOUNT_KEY, "left_semi"
    )


def settle(postings: DataFrame, queue: Sequence[str] = ("warehouse_id",)) -> DataFrame:
    """Return the `TURN_KEY` of each rejected request. All other requests are accepted.

    `queue` lists the account columns whose values are the same for all postings of a request.
    """
    waiting = materialize(
        postings.withColumn("queue", F.xxhash64(*queue)).select(_PENDING_COLUMNS)
    )
    return (
        _decide_postings(waiting, may_split=True)
        .where(~F.col("accepted"))
        .select(TURN_KEY)
    )


def _decide_postings(waiting: DataFrame, may_split: bool) -> DataFrame:
    """Return (turn, tie, accepted) for materialized postings. Omitted requests are accepted."""
    max_queue_rows = QUEUE_ROWS.get(waiting.sparkSession)
    decisions, count_before_bounds = [], None
    while (count := row_count(waiting)) > max_queue_rows:
        queue_sizes = waiting.groupBy("queue").count()
        long_queues = materialize(queue_sizes.where(F.col("count") > max_queue_rows))
        if not row_count(long_queues):
            break
        long_queue_rows = long_queues.agg(F.sum("count")).first()[0]
        if long_queue_rows < count:
            short_queue_postings = waiting.join(long_queues, "queue", "left_anti")
            decisions.append(
                _in_sequence(short_queue_postings, count - long_queue_rows)
            )
            waiting = materialize(waiting.join(long_queues, "queue", "left_semi"))

        if (
            count_before_bounds is None
            or long_queue_rows <= _PROGRESS_THRESHOLD * count_before_bounds
        ):
            decided = _decide_by_bounds(waiting)
            count_before_bounds = long_queue_rows
        elif may_split:
            waiting = _assign_conflict_queues(waiting)
            may_split = False
            continue
        else:
            decided = _decide_before_median(waiting, long_queues)
            count_before_bounds = None
        decided = materialize(decided)
        decisions.append(decided)
        waiting = _get_pending_postings(waiting, decided)
    return union_by_name([*decisions, _in_sequence(waiting, count)])


def _assign_conflict_queues(waiting: DataFrame) -> DataFrame:
    """Assign postings to one queue per connected component of accounts linked by requests."""
    postings = waiting.withColumn("node", F.xxhash64(*ACCOUNT_KEY))
    min_nodes = postings.groupBy(TURN_KEY).agg(F.min("node").alias("first"))
    components = connected_components(
        join_skewed_to_aggregate(postings, min_nodes, TURN_KEY).select("node", "first")
    )
    queue = F.coalesce("component", "node").alias("queue")
    return materialize(
        postings.join(components, "node", "left").select(queue, *POSTING_COLUMNS)
    )


def _decide_by_bounds(waiting: DataFrame) -> DataFrame:
    """Decide requests unaffected by earlier outcomes, which always includes each queue's first."""
    running_totals = with_window_columns(
        waiting,
        ACCOUNT_KEY,
        TURN_KEY,
        debits=running_sum(_debit()),
        credits=running_sum(_credit()),
    )
    lower_bound = F.col("balance") + F.col("debits") + _credit()
    upper_bound = F.col("balance") + F.col("credits") + _debit()
    return (
        running_totals.groupBy(TURN_KEY)
        .agg(
            F.bool_and(~F.col("checked") | (lower_bound >= 0)).alias("accepted"),
            F.bool_or(F.col("checked") & (upper_bound < 0)).alias("refused"),
        )
        .where(F.col("accepted") | F.col("refused"))
        .drop("refused")
    )


def _decide_before_median(waiting: DataFrame, queue_sizes: DataFrame) -> DataFrame:
    """Decide the requests before each queue's median turn. Later requests cannot affect them."""
    turn = F.struct(*TURN_KEY)
    is_sampled = (
        F.pmod(F.xxhash64(*TURN_KEY, *ACCOUNT_KEY), F.col("count"))
        < _MEDIAN_SAMPLE_SIZE
    )
    medians = (
        waiting.join(queue_sizes, "queue")
        .where(is_sampled)
        .groupBy("queue")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .selectExpr("queue", "turns[size(turns) div 2] AS median")
    )
    first_half = join_skewed_to_aggregate(waiting, medians, "queue", "inner").where(
        turn < F.col("median")
    )
    first_half = materialize(first_half.select(_PENDING_COLUMNS))
    decisions = _decide_postings(materialize(contested(first_half)), may_split=False)
    return (
        first_half.select(TURN_KEY)
        .distinct()
        .join(decisions, TURN_KEY, "left")
        .fillna({"accepted": True})
    )


def _get_pending_postings(waiting: DataFrame, decided: DataFrame) -> DataFrame:
    """Return undecided, still contested postings with accepted changes applied to their balance."""
    running_totals = with_window_columns(
        waiting.join(decided, TURN_KEY, "left"),
        ACCOUNT_KEY,
        TURN_KEY,
        no_larger_than=waiting,
        booked=running_sum(F.when(F.col("accepted"), F.col("change"))),
    )
    undecided = running_totals.where(F.col("accepted").isNull()).withColumn(
        "balance", F.col("balance") + F.col("booked")
    )
    return materialize(contested(materialize(undecided.select(_PENDING_COLUMNS))))


def _in_sequence(waiting: DataFrame, count: int) -> DataFrame:
    """Decide requests sequentially for queues that are short enough for a single task."""
    get_queue, get_turn, get_account = (
        itemgetter(*map(_PENDING_COLUMNS.index, columns))
        for columns in (["queue"], TURN_KEY, ACCOUNT_KEY)
    )

    def process_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, queue_rows in groupby(rows, get_queue):
            applied_changes = defaultdict(int)
            for turn, request_rows in groupby(queue_rows, get_turn):
                postings = [(get_account(row), *row[-3:]) for row in request_rows]
                accepted = all(
                    balance + applied_changes[account] + change >= 0
                    for account, change, balance, checked in postings
                    if checked
                )
                if accepted:
                    for account, change, _, _ in postings:
                        applied_changes[account] += change
                yield *turn, accepted

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decisions = process_rows(
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        while chunk := list(islice(decisions, _DECISIONS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), names=[*TURN_KEY, "accepted"])

    return (
        waiting.select(_PENDING_COLUMNS)
        .repartition(min(1 + count // _POSTINGS_PER_TASK, MAX_SLICES), "queue")
        .sortWithinPartitions("queue", *TURN_KEY)
        .mapInArrow(process_batches, "turn bigint, tie bigint, accepted boolean")
    )
