"""Client value, relationship dimension, pricing and budget jobs.

The value jobs measure the latest test snapshot's clients. The pricing and
budget jobs without a model use the deterministic stand-in score; the
retention plan and the risk table use the model's probabilities.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import daily as D
from lapsekit.operators import metrics as ME
from lapsekit.operators import relations as RE
from lapsekit.operators import retention as RT
from lapsekit.operators import value as VA
from lapsekit.operators.best_list import choose_contacts
from lapsekit.operators.folds import Fold
from lapsekit.plans.churn import fold_plan
from lapsekit.plans.daily import all_days
from lapsekit.plans.model import score_latest, score_latest_clients, split_snapshots
from lapsekit.session import run_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.files import write_results
from lapsekit.sources.tables import read_client_relations, read_order_lines


def load_client_relations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Validate the relationship export and publish the one-row-per-client dimension.

    Writes ``dimension`` (replacing the previous version), ``quarantine``
    (clients with contradicting rows) and ``off_list`` (count of values outside
    the known relations) under ``out_dir``; returns the stored dimension.
    """
    out_dir = out_dir or run_dir(spark, "client-relations")
    rel = read_client_relations(spark, data_dir)
    write_results(RE.client_dimension(rel), f"{out_dir}/dimension")
    write_results(RE.contradicting_clients(rel), f"{out_dir}/quarantine")
    write_results(RE.off_list_count(rel), f"{out_dir}/off_list")
    return spark.read.parquet(f"{out_dir}/dimension").select("client_id", "quali_relation")


def client_relations_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relationship dimension without storing it."""
    return RE.client_dimension(read_client_relations(spark, data_dir))


def _value_inputs(everyone: DataFrame, settings: Settings, population: DataFrame | None = None):
    """Population, its kept days and the last of them, from a client-day table with unassigned lines."""
    if population is None:
        population = split_snapshots(everyone.where(F.col("client_id").isNotNull()), settings, 1)
    population = population.select("client_id", "avg_time_purchase")
    kept = VA.kept_days(everyone, population, VA.value_cutoff(everyone, settings.horizon_days))
    return population, kept, VA.last_kept_day(kept)


def client_tenure(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Days each latest-test client has been a client, up to a year."""
    _, kept, last_day = _value_inputs(all_days(spark, data_dir, settings), settings)
    if last_day is None:
        return spark.createDataFrame([], "client_id long, first_day date, nr_days_client long")
    return VA.client_tenure(kept, last_day, settings.tenure_cap_days)


def trailing_sales(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Net sales of each latest-test client over the trailing year."""
    _, kept, last_day = _value_inputs(all_days(spark, data_dir, settings), settings)
    if last_day is None:
        return spark.createDataFrame([], "client_id long, sales_last_year decimal(28,4), lines_last_year long")
    return VA.trailing_sales(kept, last_day, settings.value_lookback_days)


def client_value(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS,
                 population: DataFrame | None = None) -> DataFrame:
    """Yearly revenue potential and relationship of each latest-test client.

    ``population`` may pass the latest test snapshot when a job already has
    it stored; otherwise it is built.
    """
    return value_clients(all_days(spark, data_dir, settings), client_relations_dimension(spark, data_dir), settings, population)


def value_clients(everyone: DataFrame, relations: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                  population: DataFrame | None = None) -> DataFrame:
    """Like :func:`client_value`, for any client-day table (with its unassigned lines)."""
    population, kept, last_day = _value_inputs(everyone, settings, population)
    if last_day is None:
        return everyone.sparkSession.createDataFrame([], "client_id long, avg_time_purchase double, quali_relation string, "
                                                         "nr_days_client long, sales_last_year decimal(28,4), potential_revenue double")
    return VA.client_value(population, kept, last_day, relations, settings.tenure_cap_days, settings.value_lookback_days)


def segment_quantile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """80th percentile of potential revenue per relationship value."""
    return VA.segment_quantile(client_value(spark, data_dir, settings), settings.segment_quantile)


def _priced_stand_in(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    valued = ME.stand_in_score(client_value(spark, data_dir, settings))
    return RT.price_interventions(valued, settings.tier_rules, settings.gain_factor, settings.accuracy_divisor)


def price_interventions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Contact cost, tier, expected gain and value per valued client (stand-in score)."""
    return _priced_stand_in(spark, data_dir, settings)


def _curve_stand_in(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return RT.budget_curve(_priced_stand_in(spark, data_dir, settings))


def budget_curve(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Priority order with running cost, value and return per cost (stand-in score)."""
    return _curve_stand_in(spark, data_dir, settings).select(
        "client_id", "priority", "cost_intervention", "expected_value", "return_per_cost",
        "cost_sum", "expected_value_sum", "return_per_cost_sum")


def select_within_budget(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients to contact under the budget (stand-in score)."""
    return RT.select_within_budget(_curve_stand_in(spark, data_dir, settings), settings.budget).select(
        "client_id", "priority", "client_rank", "cost_intervention", "expected_value", "cost_sum",
        "expected_value_sum")


def value_at_budget(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Expected value and spend of the contact list at the budget (stand-in score)."""
    return RT.value_at_budget(_curve_stand_in(spark, data_dir, settings), settings.budget)


def optimal_budget(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Budget where the running expected value peaks (stand-in score)."""
    return RT.optimal_budget(_curve_stand_in(spark, data_dir, settings))


def contact_mix(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Selected clients per tier at the budget (stand-in score)."""
    return RT.contact_mix(RT.select_within_budget(_curve_stand_in(spark, data_dir, settings), settings.budget))


def budget_sweep(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Selection size, spend and value over a range of budgets (stand-in score)."""
    return RT.budget_sweep(_curve_stand_in(spark, data_dir, settings))


def stored_test_snapshot(spark: SparkSession, scoring_dir: str) -> DataFrame:
    """The latest test snapshot written by :func:`score_latest_clients`."""
    return spark.read.parquet(f"{scoring_dir}/snapshots").where(F.col("split") == "test")


def risk_value_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Model churn probability beside client value and relationship, with the at-risk flag."""
    out_dir = out_dir or run_dir(spark, "risk-value")
    scores = score_latest_clients(spark, data_dir, f"{out_dir}/scoring", settings)
    valued = client_value(spark, data_dir, settings, stored_test_snapshot(spark, f"{out_dir}/scoring"))
    return valued.join(scores.select("client_id", "preds"), "client_id", "left").select(
        "client_id", "preds", (F.col("preds") > F.lit(settings.threshold)).alias("at_risk"),
        "quali_relation", "nr_days_client", "sales_last_year", "potential_revenue",
    )


def client_value_by_branch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients and potential revenue per branch, in total and at risk, to route the contact list.

    A client belongs to the branch with most of its purchase lines. Writes
    ``clients``, each valued client with its branch, under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "branch-value")
    valued = risk_value_table(spark, data_dir, f"{out_dir}/risk", settings)
    cutoff = VA.value_cutoff(all_days(spark, data_dir, settings), settings.horizon_days)
    kept = D.lines_between(read_order_lines(spark, data_dir), None, cutoff)
    write_results(valued.join(VA.main_branch(kept), "client_id", "left"), f"{out_dir}/clients")
    return VA.value_by_branch(spark.read.parquet(f"{out_dir}/clients"))


def retention_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """From raw lines and relationships to a ranked, budgeted contact list.

    Scores come from the model fitted on the latest train split. Writes the
    plan with its running sums (``curve``), ``value_at_budget``,
    ``optimal_budget`` and ``contact_mix`` under ``out_dir``; returns the plan.
    """
    return plan_contacts(all_days(spark, data_dir, settings), client_relations_dimension(spark, data_dir),
                         out_dir or run_dir(spark, "retention-plan"), settings)


def plan_contacts(everyone: DataFrame, relations: DataFrame, out_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Like :func:`retention_plan`, as of the last purchase day of any client-day table (with its unassigned lines)."""
    spark = everyone.sparkSession
    scores = score_latest(everyone.where(F.col("client_id").isNotNull()), f"{out_dir}/scoring", settings)
    valued = value_clients(everyone, relations, settings, stored_test_snapshot(spark, f"{out_dir}/scoring")).join(
        scores.select("client_id", "preds"), "client_id", "inner")
    priced = RT.price_interventions(valued, settings.tier_rules, settings.gain_factor, settings.accuracy_divisor)
    curve = RT.budget_curve(priced).withColumn(
        "selected", F.col("cost_sum") < F.lit(settings.budget))
    write_results(curve, f"{out_dir}/curve")
    stored_curve = spark.read.parquet(f"{out_dir}/curve")
    write_results(RT.value_at_budget(stored_curve, settings.budget), f"{out_dir}/value_at_budget")
    write_results(RT.optimal_budget(stored_curve), f"{out_dir}/optimal_budget")
    write_results(RT.contact_mix(stored_curve.where("selected")).coalesce(1), f"{out_dir}/contact_mix")
    return stored_curve.select(
        "client_id", "quali_relation", "preds", "potential_revenue", "cost_intervention", "client_rank",
        "expected_gain", "expected_value", "return_per_cost", "priority", "cost_sum", "expected_value_sum",
        "selected",
    )


def plan_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  settings: Settings = DEFAULT_SETTINGS, parallel_folds: int = 5) -> DataFrame:
    """What contacting the selected clients was expected to bring in past periods, and what it would have been worth.

    Each fold's plan is made as it would have been then, from the days before
    its cutoff, and compared with who churned in the period after. Folds
    run side by side, as their models do in the backtest. Writes each
    ``fold=k`` plan and the ``result`` under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "plan-backtest")
    everyone, relations = all_days(spark, data_dir, settings), client_relations_dimension(spark, data_dir)
    folds = fold_plan(everyone.where(F.col("client_id").isNotNull()), settings)

    def replay(fold: Fold) -> DataFrame:
        path = f"{out_dir}/fold={fold.fold}"
        plan = plan_contacts(D.date_range(everyone, None, fold.cutoff), relations, path, settings)
        outcome = spark.read.parquet(f"{path}/scoring/scores").select("client_id", "churn")
        return RT.realised_value(plan.join(outcome, "client_id"), settings.gain_factor, settings.accuracy_divisor).select(
            F.lit(fold.fold).alias("fold"), F.lit(fold.test_anchor).alias("test_anchor"), "*")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel_folds, len(folds)))) as pool:
        result = reduce(DataFrame.unionByName, pool.map(replay, folds))
    write_results(result.coalesce(1), f"{out_dir}/result")
    return spark.read.parquet(f"{out_dir}/result")


def best_contact_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The clients worth most together under each of several budgets (stand-in score).

    Writes these ``lists``, and ``model_lists``, the same choice made with the
    retention plan's model scores, under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "contact-lists")
    write_results(choose_contacts(_priced_stand_in(spark, data_dir, settings), RT.DEFAULT_BUDGETS), f"{out_dir}/lists")
    plan = retention_plan(spark, data_dir, f"{out_dir}/plan", settings)
    write_results(choose_contacts(plan, RT.DEFAULT_BUDGETS), f"{out_dir}/model_lists")
    return spark.read.parquet(f"{out_dir}/lists")


def approx_segment_quantile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate 80th percentile of potential revenue per relationship value."""
    from lapsekit.operators.approx import approx_segment_quantile as approx

    return approx(client_value(spark, data_dir, settings), settings.segment_quantile)
