"""Allocate candidates to jobs to maximise total score with an auction algorithm (Bertsekas, 1988).

In each round, every bidder bids for its most valuable pairs at the sellers' current prices. Sellers
accept their highest bids, and those at capacity raise their price towards the lowest accepted bid.
Pairs are partitioned by candidate once; prices and assignments are shuffled to those partitions. A
candidate has at most one pair per job. Each task selects a job's top rows before any shuffle.

The prices on both sides form a solution of the dual linear programme, so they give an upper bound
on the total of any allocation. The auction stops once the best allocation so far is within
tolerance of the tightest bound.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.ordered import top_k
from canvass.operators.selection import get_contactable_pairs
from canvass.operators.skew import broadcast_if_small, skew_join
from canvass.operators.worklist import listed_jobs
from canvass.settings import LIMIT
from canvass.sources.files import (
    materialize_with_metrics,
    delete_materialized,
    materialize,
)
from canvass.sources.tables import Inputs, open_tables

# The scaled value of the highest score. Integer values keep sums independent of row order.
_VALUE_SCALE = 1 << 50

# The minimum bid increment starts at this fraction of the mean value and shrinks by the divisor.
_FIRST_STEP, _STEP_DIVISOR = 0.004, 3

_SCORED_PAIR_COLS = [*PAIR_KEY_COLS, "score"]

_PAIRS_PER_TASK = 1_000_000


class _Market(NamedTuple):
    """Pairs split by candidate into `parts` partitions, and the SQL for a row's value (`worth`).

    Scaled values compress poorly, so they are computed on demand and never stored or shuffled.
    """

    pairs: DataFrame
    parts: int
    worth: str


class _MarketSide(NamedTuple):
    key: str
    room: int


@dataclass(frozen=True)
class AuctionResult:
    """The result of an auction.

    Attributes:
        pairs: The allocated pairs with their scores.
        share: A proven lower bound on their total score, as a fraction of the optimum.
        rounds: The number of bidding rounds run.
    """

    pairs: DataFrame
    share: float
    rounds: int


def _materialize_with_totals(
    df: DataFrame, **exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    sum_exprs = {
        name: f"nvl(sum(CAST({expr} AS decimal(28))), 0)"
        for name, expr in exprs.items()
    }
    materialized, totals = materialize_with_metrics(df, **sum_exprs)
    return materialized, {name: int(total) for name, total in totals.items()}


def _get_seller_prices(df: DataFrame, seller: _MarketSide) -> DataFrame:
    """Return each seller's `price`, omitting sellers without a positive price."""
    return df.filter("price > 0").groupBy(seller.key).agg(F.max("price").alias("price"))


def _build_offers(
    market: _Market, assignments: DataFrame, prices: DataFrame, seller: _MarketSide
) -> DataFrame:
    """Return every pair with its seller's `price`, if any, and a `held` flag if it is assigned."""
    by_candidate = assignments.repartition(market.parts, CANDIDATE_ID_COL).groupBy(
        CANDIDATE_ID_COL
    )
    assigned_jobs = by_candidate.agg(F.collect_list(JOB_ID_COL).alias("jobs"))
    pairs = market.pairs.join(
        assigned_jobs.hint("merge"), CANDIDATE_ID_COL, "left"
    ).selectExpr(
        *_SCORED_PAIR_COLS, f"array_contains(jobs, {JOB_ID_COL}) IS TRUE AS held"
    )
    if seller.key == CANDIDATE_ID_COL:
        return pairs.join(prices.hint("merge"), CANDIDATE_ID_COL, "left")
    return skew_join(
        pairs, broadcast_if_small(prices, JOB_ID_COL, "price"), JOB_ID_COL, "left"
    )


def _compute_bids(
    offers: DataFrame,
    value_sql: str,
    bidder: _MarketSide,
    seller: _MarketSide,
    step: int,
    round_no: int,
) -> DataFrame:
    """Select each bidder's top pairs. A bid is the pair's value minus the runner-up's `profit`.

    Currently assigned pairs get a bonus of one step. The rest get up to half a step of hash-based
    jitter, so that bidders with several equally good sellers do not all pick the same one.
    """
    jitter_sql = f"pmod(xxhash64({JOB_ID_COL}, {CANDIDATE_ID_COL}, {round_no}), {(step + 1) // 2}L)"
    net_value_sql = (
        f"{value_sql} - nvl(price, 0) + IF(held, {step}L, {jitter_sql}) AS value"
    )
    valued_offers = offers.selectExpr(*_SCORED_PAIR_COLS, "held", net_value_sql)
    order = [F.desc("value"), F.desc("held"), seller.key]
    profit_sql = f"max(IF(pos > {bidder.room}, value, 0)) OVER (PARTITION BY {bidder.key}) AS profit"
    return (
        top_k(valued_offers.filter("value > 0"), [bidder.key], order, bidder.room + 1)
        .selectExpr("*", profit_sql)
        .filter(f"pos <= {bidder.room}")
        .select(*_SCORED_PAIR_COLS, "profit")
    )


def _resolve_bids(
    bids: DataFrame,
    prices: DataFrame,
    value_sql: str,
    bidder: _MarketSide,
    seller: _MarketSide,
    step: int,
) -> DataFrame:
    """Return the winning bids with their seller's new `price`, plus rows counting `vacant` slots.

    A seller at capacity sets its price midway between its lowest winning bid and the greater of its
    highest losing bid and its previous price. At either extreme, a bidder would be nearly
    indifferent and the assignment would oscillate.
    """
    seller_window = f"OVER (PARTITION BY {seller.key})"
    is_winner = f"pos <= {seller.room}"
    bids = bids.selectExpr(*_SCORED_PAIR_COLS, f"{value_sql} + {step}L - profit AS bid")
    ranked = top_k(bids, [seller.key], [F.desc("bid"), bidder.key], seller.room + 1)
    return (
        ranked.unionByName(
            prices.filter("price > 0").drop("holders"), allowMissingColumns=True
        )
        .selectExpr(
            "*",
            f"max(IF(pos = {seller.room}, bid, NULL)) {seller_window} AS ceiling",
            f"max(IF({is_winner}, 0, nvl(bid, price))) {seller_window} AS floor",
            f"nvl2(pos, 0, {seller.room} - count_if({is_winner}) {seller_window}) AS vacant",
        )
        .filter(f"pos IS NULL OR {is_winner}")
        .selectExpr(
            *_SCORED_PAIR_COLS,
            f"{value_sql} + {step}L - bid AS profit",
            "vacant",
            "nvl((floor + ceiling) DIV 2, floor) AS price",
        )
    )


def _run_bidding_rounds(
    market: _Market,
    bidder: _MarketSide,
    seller: _MarketSide,
    step: int,
    tolerance: float,
) -> AuctionResult:
    """Run bidding rounds until the duality gap is within `tolerance`.

    Each round targets one of the gap's three components. Losing bids are addressed by bidding
    again, unsold capacity by swapping the bidder and seller roles, and overpayment by reducing
    the step.
    """
    value_sql = market.worth
    assignments = market.pairs.select(*PAIR_KEY_COLS).limit(0)
    prices = assignments.selectExpr(seller.key, "0L AS price")
    best_sales, best_total, upper_bound, temp_dfs = None, 0, float("inf"), []
    for round_no in count(1):
        offers = _build_offers(market, assignments, prices, seller)
        bids, bid_totals = _materialize_with_totals(
            _compute_bids(offers, value_sql, bidder, seller, step, round_no),
            gain="profit",
        )
        sales, sale_totals = _materialize_with_totals(
            _resolve_bids(bids, prices, value_sql, bidder, seller, step),
            total=value_sql,
            gain="profit",
            unsold="CAST(price AS decimal(19)) * vacant",
            overpaid=f"greatest(price + profit - {value_sql}, 0)",
        )
        total = sale_totals["total"]
        lost_profit = bid_totals["gain"] - sale_totals["gain"]
        unsold_value = sale_totals["unsold"]
        upper_bound = min(
            upper_bound, total + lost_profit + unsold_value + sale_totals["overpaid"]
        )
        if total > best_total:
            best_sales, best_total = sales, total
        delete_materialized(*(df for df in temp_dfs if df is not best_sales))
        temp_dfs = [prices, bids, sales, best_sales]
        if best_total >= (1 - tolerance) * upper_bound:
            allocated = materialize(
                best_sales.filter("score IS NOT NULL").select(*PAIR_KEY_COLS, "score")
            )
            delete_materialized(*temp_dfs)
            return AuctionResult(allocated, best_total / upper_bound, round_no)

        assignments = sales.filter("score IS NOT NULL").select(*PAIR_KEY_COLS)
        potential_gain = total + lost_profit + unsold_value - best_total
        if potential_gain <= max(sale_totals["overpaid"] / 4, total * tolerance / 2):
            step = step // _STEP_DIVISOR + 1
        elif unsold_value > 2 * lost_profit:
            sales = bids.selectExpr(bidder.key, "profit AS price")
            bidder, seller = seller, bidder
        prices = materialize(_get_seller_prices(sales, seller))


def run_auction(
    scores: DataFrame, per_job: int, per_person: int, tolerance: float = 9e-4
) -> AuctionResult:
    """Select pairs that respect both capacities and total within `tolerance` of the optimum.

    Pairs in `scores` must be distinct and have finite scores. Only positive scores are selected.
    The result is deterministic and independent of input partitioning.

    Each round scans all pairs once. A few rounds suffice if either side has spare capacity; dozens
    are needed if both are constrained. If all jobs also rank candidates alike, prices rise slowly
    and convergence takes a hundred rounds or more. A larger tolerance shortens this considerably.
    """
    if min(per_job, per_person) < 1 or not 1e-9 <= tolerance < 1:
        raise ValueError(
            "both capacities must be positive, and the tolerance from 1e-9 to under 1"
        )
    positive_scores = scores.select(*PAIR_KEY_COLS, "score").filter("score > 0")
    materialized, metrics = materialize_with_metrics(
        positive_scores, highest="max(score)", n="count(*)"
    )
    if not metrics["n"]:
        return AuctionResult(materialized, 1.0, 0)

    parallelism = scores.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(metrics["n"] // _PAIRS_PER_TASK + 1, parallelism)
    partitioned = materialized.repartition(
        num_partitions, CANDIDATE_ID_COL
    ).sortWithinPartitions(CANDIDATE_ID_COL)
    value_sql = f"ceil(score / double('{metrics['highest']}') * {_VALUE_SCALE}L)"
    market = _Market(
        partitioned.persist(StorageLevel.DISK_ONLY), num_partitions, value_sql
    )
    try:
        mean_value = (
            int(
                partitioned.selectExpr(
                    f"sum(CAST({value_sql} AS decimal(28)))"
                ).first()[0]
            )
            // metrics["n"]
        )
        sides = _MarketSide(CANDIDATE_ID_COL, per_person), _MarketSide(
            JOB_ID_COL, per_job
        )
        return _run_bidding_rounds(
            market, *sides, int(mean_value * _FIRST_STEP) + 1, tolerance
        )
    finally:
        partitioned.unpersist()
        delete_materialized(materialized)


def max_score_allocation(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT, per_person: int = 3
) -> DataFrame:
    """Allocate candidates to the listed jobs, reaching at least 99.9% of the optimal total score.

    Each job gets at most `limit` candidates, and each candidate at most `per_person` notifications.
    Unlike in `stable_allocation`, a job can lose its best candidate if that raises the total score.
    """
    tables = open_tables(spark, inputs)
    return run_auction(
        get_contactable_pairs(tables, listed_jobs(tables)), limit, per_person
    ).pairs
