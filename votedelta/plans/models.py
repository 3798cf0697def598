"""Per-party least-squares models of district vote ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.ratio import whole_percent_label
from votedelta.operators.regression import (
    INTERCEPT_TERM,
    bootstrap_intervals,
    coefficient_table,
    fit_bands,
    fit_statistics,
    leave_one_out_statistics,
    two_predictor_table,
)
from votedelta.operators.reshape import pivot_unique
from votedelta.operators.resistant import resistant_fit

SCORE_TERM = "plus_minus"
GAP_TERM = "gap"


def score_model(scored: DataFrame) -> DataFrame:
    """Per party: 100 x intercept (baseline) and 100 x slope (change per
    point) of vote_ratio on plus_minus; rows weigh as rows."""
    stats = fit_statistics(scored, ["party"], "vote_ratio", "plus_minus")
    return stats.select(
        "party",
        (F.col("intercept") * 100.0).alias("baseline"),
        (F.col("slope") * 100.0).alias("change_per_point"),
    )


def score_model_without_each_state(scored: DataFrame) -> DataFrame:
    """Per party and state, the score model's baseline and change per point
    refitted without that state's rows, next to the values over all states,
    to show whether one state drives the headline figures.  One aggregate of
    per-state sufficient statistics (see ``leave_one_out_statistics``)."""
    rest = leave_one_out_statistics(scored, ["party"], "state", "vote_ratio", "plus_minus")
    return rest.select(
        "party", F.col("state").alias("left_out_state"), F.col("n").alias("pairs"),
        (F.col("intercept") * 100.0).alias("baseline"),
        (F.col("slope") * 100.0).alias("change_per_point"),
        (F.col("full_intercept") * 100.0).alias("full_baseline"),
        (F.col("full_slope") * 100.0).alias("full_change_per_point"),
    )


def score_model_wide(scored: DataFrame) -> DataFrame:
    """The score model's coefficient rows pivoted to one row per party with
    one column per term; a repeated (party, term) cell fails the query."""
    stats = fit_statistics(scored, ["party"], "vote_ratio", "plus_minus")
    coefficients = coefficient_table(stats, ["party"], SCORE_TERM)
    return pivot_unique(coefficients, ["party"], "term",
                        {INTERCEPT_TERM: "intercept", SCORE_TERM: "slope"}, "estimate")


def model_headlines(model: DataFrame) -> DataFrame:
    """One row: D and R baselines as whole-percent labels and the rounded
    ratio of the absolute slopes, D over R."""
    def pick(party: str, column: str):
        return F.max(F.when(F.col("party") == party, F.col(column)))

    per_party = model.agg(
        pick("D", "baseline").alias("_d_base"), pick("R", "baseline").alias("_r_base"),
        pick("D", "change_per_point").alias("_d_slope"), pick("R", "change_per_point").alias("_r_slope"),
    )
    effect = F.try_divide(F.abs(F.col("_d_slope")), F.abs(F.col("_r_slope")))
    return per_party.select(
        whole_percent_label(F.col("_d_base")).alias("d_baseline"),
        whole_percent_label(F.col("_r_base")).alias("r_baseline"),
        F.when(F.col("_r_slope") != 0, F.bround(effect, 0).cast("long")).alias("relative_effect"),
    )


def score_trend_bands(scored: DataFrame, points: int = 80) -> DataFrame:
    """Per party, fitted line and 95% band of vote_ratio on plus_minus."""
    stats = fit_statistics(scored, ["party"], "vote_ratio", "plus_minus")
    return fit_bands(stats, ["party"], points)


def gap_model(with_gap: DataFrame) -> DataFrame:
    """Per party, the coefficient table of vote_ratio on the ticket gap."""
    complete = with_gap.where(F.col("vote_ratio").isNotNull() & F.col("gap").isNotNull())
    stats = fit_statistics(complete, ["party"], "vote_ratio", "gap")
    return coefficient_table(stats, ["party"], GAP_TERM)


def gap_model_without_each_state(with_gap: DataFrame) -> DataFrame:
    """Per party and state, the gap model's coefficient table refitted
    without that state's rows, next to the estimate over all states, to show
    which states drive the slope.

    Every refit comes from per-state sufficient statistics (see
    ``leave_one_out_statistics``), so the rows are aggregated once and no
    state is ever paired with the others' rows.
    """
    complete = with_gap.where(F.col("vote_ratio").isNotNull() & F.col("gap").isNotNull())
    rest = leave_one_out_statistics(complete, ["party"], "state", "vote_ratio", "gap")
    keys = ["party", "left_out_state", "pairs", "full_intercept", "full_slope"]
    named = rest.withColumnRenamed("state", "left_out_state").withColumn("pairs", F.col("n"))
    table = coefficient_table(named, keys, GAP_TERM)
    full = F.when(F.col("term") == INTERCEPT_TERM, F.col("full_intercept")).otherwise(F.col("full_slope"))
    return table.select("party", "left_out_state", "pairs", "term", "estimate", "std_error",
                        "statistic", "p_value", full.alias("full_estimate"))


def score_and_gap_model(with_gap: DataFrame) -> DataFrame:
    """Per party, the coefficient table of vote_ratio on plus-minus score and
    ticket gap together, to see whether either matters beside the other."""
    return two_predictor_table(with_gap, ["party"], "vote_ratio", SCORE_TERM, GAP_TERM)


def _both_models(scored: DataFrame, with_gap: DataFrame) -> DataFrame:
    """The rows that the score and the gap model fit, with their predictor as x."""
    models = [rows.selectExpr(f"'{name}' AS model", "party", "state_district", "vote_ratio", f"{x} AS x")
              for name, rows, x in (("score", scored, SCORE_TERM), ("gap", with_gap, GAP_TERM))]
    return models[0].unionByName(models[1])


def model_bootstrap_intervals(scored: DataFrame, with_gap: DataFrame) -> DataFrame:
    """95% intervals of the score and the gap model's coefficients over resampled
    districts, which hold where districts repeat or errors are not normal."""
    return bootstrap_intervals(_both_models(scored, with_gap), ["model", "party"], "state_district", "vote_ratio", "x")


def outlier_resistant_models(scored: DataFrame, with_gap: DataFrame) -> DataFrame:
    """The score and the gap model refitted so that a mistyped district count does
    not move the slope, instead of leaving out extreme districts by hand."""
    return resistant_fit(_both_models(scored, with_gap), ["model", "party"], "vote_ratio", "x")


def gap_trend_bands(with_gap: DataFrame, points: int = 80) -> DataFrame:
    """Per party, fitted line and 95% band of vote_ratio on the ticket gap."""
    stats = fit_statistics(with_gap, ["party"], "vote_ratio", "gap")
    return fit_bands(stats, ["party"], points)


def score_model_residuals(scored: DataFrame) -> DataFrame:
    """Each scored row with its party's fitted ratio at its plus-minus score
    and the residual (actual minus fitted), to find districts that beat or
    missed their party's trend.

    The per-party fit is one row per party code, so it is broadcast to the
    rows; rows without both values get NULL fit and residual.
    """
    fits = fit_statistics(scored, ["party"], "vote_ratio", "plus_minus").selectExpr(
        "party AS _fit_party", "intercept AS _a", "slope AS _b")
    joined = scored.join(F.broadcast(fits), F.expr("party <=> _fit_party"), "left")
    return joined.selectExpr(
        *scored.columns,
        "CASE WHEN plus_minus IS NOT NULL AND vote_ratio IS NOT NULL "
        "THEN _a + coalesce(_b, 0D) * plus_minus END AS fitted",
    ).selectExpr("*", "vote_ratio - fitted AS residual")
