"""How far the receipts to score differ from those a model learned on, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame

from couponspark.functions.columns import exprs
from couponspark.operators.features import FEATURES, SCORING_FEATURE_TABLE_SQL, TRAINING_FEATURE_TABLE_SQL
from couponspark.session import cut_lineage

# Values that differ less are the same value.
VALUE_PLACES = 9


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per model feature: means, shares of missing values, and the greatest gap between the two distributions.

    `max_gap` is the greatest difference, over all values, between the shares of rows up to that value.
    Rows are counted per distinct value first; only those values are rounded and summed, and running shares are
    taken over their counts.
    """
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in FEATURES)
    side = lambda rows, learned: rows.selectExpr(f"stack({len(FEATURES)}, {pairs}) AS (feature, value)", f"{learned} AS learned")
    values = side(training, "true").unionByName(side(scoring, "false"))
    distinct = values.groupBy("feature", "value").agg(*exprs(t="count_if(learned)", s="count_if(NOT learned)"))
    counts = distinct.groupBy("feature", distinct.value.isNull().alias("missing"), exprs(v=f"round(value, {VALUE_PLACES})")[0]).agg(*exprs(
        t="sum(t)", s="sum(s)", t_sum="sum(value * t)", s_sum="sum(value * s)",
    ))
    counts = cut_lineage(counts)  # the gaps and the totals both read them
    share = lambda n: f"try_divide(sum({n}) OVER (PARTITION BY feature ORDER BY v), sum({n}) OVER (PARTITION BY feature))"
    gaps = counts.filter("NOT missing").selectExpr("feature", f"abs({share('t')} - {share('s')}) AS gap")
    gaps = gaps.groupBy("feature").agg(*exprs(max_gap="max(gap)"))
    known = lambda n: f"sum(CASE WHEN NOT missing THEN {n} END)"
    lacking = lambda n: f"try_divide(sum(CASE WHEN missing THEN {n} ELSE 0 END), sum({n}))"
    totals = counts.groupBy("feature").agg(*exprs(
        training_mean=f"try_divide(sum(t_sum), {known('t')})", scoring_mean=f"try_divide(sum(s_sum), {known('s')})",
        training_null_share=lacking("t"), scoring_null_share=lacking("s"),
    ))
    # One row per feature, also where both tables are empty.
    names = training.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(gaps, "feature", "left")


# DuckDB statement restating the report over the raw log views.

_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, {learned} AS learned FROM {table}"
    for c in FEATURES for table, learned in (("training", "true"), ("scoring_rows", "false"))
)

FEATURE_DRIFT_SQL = f"""WITH training AS ({TRAINING_FEATURE_TABLE_SQL}), scoring_rows AS ({SCORING_FEATURE_TABLE_SQL}),
vals AS ({_VALUES}),
totals AS (
  SELECT feature, avg(v) FILTER (WHERE learned) AS training_mean, avg(v) FILTER (WHERE NOT learned) AS scoring_mean,
         avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0 END) FILTER (WHERE learned) AS training_null_share,
         avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0 END) FILTER (WHERE NOT learned) AS scoring_null_share,
         count(v) FILTER (WHERE learned) AS t_all, count(v) FILTER (WHERE NOT learned) AS s_all
  FROM vals GROUP BY feature),
steps AS (
  SELECT feature, round(v, 9) AS x, count(*) FILTER (WHERE learned) AS t, count(*) FILTER (WHERE NOT learned) AS s
  FROM vals WHERE v IS NOT NULL GROUP BY ALL),
gaps AS (
  SELECT feature, abs(sum(a.t) / any_value(t_all) - sum(a.s) / any_value(s_all)) AS gap
  FROM steps b JOIN steps a USING (feature) JOIN totals USING (feature) WHERE a.x <= b.x GROUP BY feature, b.x)
SELECT feature, training_mean, scoring_mean, training_null_share, scoring_null_share, max(gap) AS max_gap
FROM totals LEFT JOIN gaps USING (feature) GROUP BY ALL"""
