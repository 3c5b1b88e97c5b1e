"""Pricing contacts and choosing whom to call under a sales budget.

Each valued client gets a contact cost and tier from its relationship and
potential revenue (a rule list, first match wins). Its expected value is
``gain_factor * preds * potential_revenue - cost / accuracy_divisor``.
Clients are ordered by return per cost (highest first, ties by client id),
and the running cost of that order decides who fits a budget: the selection
is the prefix whose running cost stays strictly below it. It is a greedy
prefix, not a knapsack: a cheaper client after the first one that does not
fit is never taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.lines import count_where
from lapsekit.operators.ordered import Key, running_sums
from lapsekit.settings import DEFAULT_TIER_RULES, TierRule

DEFAULT_BUDGETS = (1000.0, 2500.0, 5000.0, 10000.0, 25000.0, 50000.0, 100000.0,
                   200000.0, 400000.0, 600000.0, 800000.0, 1000000.0)


def _rule_condition(rule: TierRule) -> Column:
    pot = F.col("potential_revenue")
    cond = (F.col("quali_relation") == F.lit(rule.relation)) & pot.isNotNull()
    if rule.min_potential is not None:
        cond = cond & (pot >= F.lit(rule.min_potential))
    if rule.max_potential is not None:
        cond = cond & (pot < F.lit(rule.max_potential))
    return F.coalesce(cond, F.lit(False))


def tier_columns(rules: tuple[TierRule, ...] = DEFAULT_TIER_RULES) -> tuple[Column, Column]:
    """``cost_intervention`` (null when no rule matches) and ``client_rank`` ('' then)."""
    cost: Column | None = None
    rank: Column | None = None
    for r in rules:
        c = _rule_condition(r)
        cost = F.when(c, F.lit(r.cost)) if cost is None else cost.when(c, F.lit(r.cost))
        rank = F.when(c, F.lit(r.tier)) if rank is None else rank.when(c, F.lit(r.tier))
    return cost.otherwise(F.lit(None).cast("double")).cast("double"), rank.otherwise(F.lit(""))


def price_interventions(valued: DataFrame, rules: tuple[TierRule, ...] = DEFAULT_TIER_RULES,
                        gain_factor: float = 0.5, accuracy_divisor: float = 0.78) -> DataFrame:
    """Cost, tier, expected gain, expected value and return per cost per client.

    ``valued`` has ``client_id, quali_relation, potential_revenue, preds``.
    """
    cost, rank = tier_columns(rules)
    priced = valued.select(
        "client_id", "quali_relation", F.col("potential_revenue").cast("double").alias("potential_revenue"),
        F.col("preds").cast("double").alias("preds"),
        cost.alias("cost_intervention"), rank.alias("client_rank"),
    )
    has_cost = F.col("cost_intervention").isNotNull()
    gain = F.lit(gain_factor) * F.col("preds") * F.col("potential_revenue")
    ev = F.col("expected_gain") - F.col("cost_intervention") / F.lit(accuracy_divisor)
    return (
        priced.withColumn("expected_gain", F.when(has_cost, gain))
        .withColumn("expected_value", F.when(has_cost, ev))
        .withColumn("return_per_cost", F.when(has_cost, F.col("expected_value") / F.col("cost_intervention")))
    )


def targetable_clients(priced: DataFrame) -> DataFrame:
    """Clients with a contact cost."""
    return priced.where(F.col("cost_intervention").isNotNull())


def budget_curve(priced: DataFrame) -> DataFrame:
    """Priority order of targetable clients with running cost, value and return per cost."""
    targets = targetable_clients(priced).where(F.col("return_per_cost").isNotNull())
    return running_sums(
        targets,
        [Key("return_per_cost", descending=True), Key("client_id")],
        {"cost_intervention": "cost_sum", "expected_value": "expected_value_sum",
         "return_per_cost": "return_per_cost_sum"},
        rank_col="priority",
    )


def select_within_budget(curve: DataFrame, budget: float) -> DataFrame:
    """The prefix of the priority order whose running cost is strictly below the budget."""
    return curve.where(F.col("cost_sum") < F.lit(budget))


def value_at_budget(curve: DataFrame, budget: float) -> DataFrame:
    """Clients selected, spend and expected value at one budget; 0 when nobody fits."""
    return budget_sweep(curve, (budget,))


def budget_sweep(curve: DataFrame, budgets: tuple[float, ...] = DEFAULT_BUDGETS) -> DataFrame:
    """Selection size, spend and expected value for each budget, from one aggregate.

    Spend and value are those of the last selected row, the one with the
    largest running cost below the budget.
    """
    aggs = []
    for i, b in enumerate(budgets):
        inside = F.col("cost_sum") < F.lit(b)
        aggs += [
            count_where(inside).alias(f"n{i}"),
            F.max(F.when(inside, F.col("cost_sum"))).alias(f"s{i}"),
            F.max_by(F.when(inside, F.col("expected_value_sum")), F.when(inside, F.col("cost_sum"))).alias(f"v{i}"),
        ]
    wide = curve.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(float(b)).alias("budget"),
            F.col(f"n{i}").cast("long").alias("clients_selected"),
            F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("spend"),
            F.coalesce(F.col(f"v{i}"), F.lit(0.0)).alias("expected_value"),
        )
        for i, b in enumerate(budgets)
    ])
    return wide.select(F.inline(rows))


def optimal_budget(curve: DataFrame) -> DataFrame:
    """Peak running expected value and the smallest budget reaching it; same for return per cost."""
    ev = F.col("expected_value_sum")
    rpc = F.col("return_per_cost_sum")
    cost = F.col("cost_sum")
    return curve.agg(
        F.min_by(cost, F.struct(-ev, cost)).alias("best_budget"),
        F.max(ev).alias("best_value"),
        F.min_by(cost, F.struct(-rpc, cost)).alias("best_rpc_budget"),
        F.max(rpc).alias("best_rpc_sum"),
    )


def contact_mix(selected: DataFrame) -> DataFrame:
    """Selected clients and their cost per tier."""
    return selected.groupBy("client_rank").agg(
        F.count(F.lit(1)).cast("long").alias("clients"),
        F.sum("cost_intervention").alias("cost"),
    )


def intervention_cost(valued: DataFrame, rules: tuple[TierRule, ...] = DEFAULT_TIER_RULES) -> DataFrame:
    """Add ``cost_intervention`` from relationship and potential revenue (null when no rule matches)."""
    cost, _ = tier_columns(rules)
    return valued.withColumn("cost_intervention", cost)


def client_rank(valued: DataFrame, rules: tuple[TierRule, ...] = DEFAULT_TIER_RULES) -> DataFrame:
    """Add the tier label ``client_rank`` (empty when no rule matches)."""
    _, rank = tier_columns(rules)
    return valued.withColumn("client_rank", rank)


def expected_value(targets: DataFrame, gain_factor: float = 0.5, accuracy_divisor: float = 0.78) -> DataFrame:
    """Add ``expected_gain``, ``expected_value`` and ``return_per_cost`` to priced clients."""
    gain = F.lit(gain_factor) * F.col("preds") * F.col("potential_revenue")
    return (
        targets.withColumn("expected_gain", gain)
        .withColumn("expected_value", F.col("expected_gain") - F.col("cost_intervention") / F.lit(accuracy_divisor))
        .withColumn("return_per_cost", F.col("expected_value") / F.col("cost_intervention"))
    )


def rank_by_return(priced: DataFrame) -> DataFrame:
    """Targetable clients with ``priority`` 1, 2, ... by return per cost, ties by client id."""
    targets = targetable_clients(priced).where(F.col("return_per_cost").isNotNull())
    return running_sums(targets, [Key("return_per_cost", descending=True), Key("client_id")], {},
                        rank_col="priority")


def realised_value(plan: DataFrame, gain_factor: float = 0.5, accuracy_divisor: float = 0.78) -> DataFrame:
    """One row that sets a plan's expectation against its outcome: ``churn`` says who left in the period after."""
    chosen = F.col("selected")
    worth = F.lit(gain_factor) * F.col("churn").cast("double") * F.col("potential_revenue") - F.col("cost_intervention") / F.lit(accuracy_divisor)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, value)), F.lit(0.0))

    return plan.agg(
        F.count(F.lit(1)).alias("targetable"), count_where(F.col("churn")).alias("targetable_churned"),
        count_where(chosen).alias("selected"), count_where(chosen & F.col("churn")).alias("selected_churned"),
        total(F.col("cost_intervention")).alias("spend"), total(F.col("expected_value")).alias("expected_value"),
        total(worth).alias("realised_value"))
