"""Football statistics: value-for-cost rankings and scraped match logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from daybook.functions import strip_ws
from daybook.operators.documents import html_table_rows as table_cells
from daybook.operators.features import fit_linear
from daybook.tables import read_table

PLAYER_COLUMNS = ["player_id", "first_name", "second_name", "goals_scored", "assists", "total_points",
                  "minutes", "creativity", "influence", "threat", "ict_index", "selected_by_percent",
                  "now_cost", "element_type"]
OUTFIELD = ("DEF", "MID", "FWD")
POINT_FEATURES = ("goals_scored", "assists", "minutes", "creativity", "influence", "threat")

# Match-log columns: output name, header label on the page, type.
MATCH_LOG_FIELDS = [("date", "Date", "date"), ("round", "Round", "string"),
                    ("result", "Result", "string"), ("opponent", "Opponent", "string"),
                    ("goals", "Goals", "bigint"), ("assists", "Assists", "bigint"),
                    ("xg", "xG: Expected Goals", "double"), ("npxg", "Non-Penalty xG", "double"),
                    ("xag", "xAG: Exp. Assisted Goals", "double")]


def _per_cost(num, cost="now_cost"):
    """Division that is null for a zero cost or a null operand."""
    return F.try_divide(num.cast("double"), F.nullif(F.col(cost), F.lit(0)).cast("double"))


def value_scores(players: DataFrame, position: str = "GK") -> DataFrame:
    """Players of a position with real attacking returns or many points,
    ranked by index-per-cost times points-per-cost."""
    kept = players.filter((F.col("element_type") == position)
                          & (((F.col("goals_scored") > 1) & (F.col("assists") > 1))
                             | (F.col("total_points") > 22)))
    ict = _per_cost(F.col("ict_index"))
    pts = _per_cost(F.col("total_points"))
    return (kept.select(*PLAYER_COLUMNS, ict.alias("ict_per_cost"), pts.alias("points_per_cost"))
            .withColumn("norm", F.col("ict_per_cost") * F.col("points_per_cost"))
            .orderBy(F.col("norm").desc_nulls_last()))


def best_per_position(players: DataFrame, n: int = 10) -> DataFrame:
    """The n best outfield players per position under two value-for-cost scores."""
    scores = F.array(
        F.struct(F.lit("ict_per_cost").alias("score_name"), _per_cost(F.col("ict_index")).alias("score")),
        F.struct(F.lit("points_minutes_per_cost").alias("score_name"),
                 _per_cost(F.col("total_points") * F.col("minutes")).alias("score")))
    long = (players.filter(F.col("element_type").isin(list(OUTFIELD)))
            .select("player_id", "element_type", F.inline(scores))
            .filter(F.col("score").isNotNull()))
    w = Window.partitionBy("score_name", "element_type").orderBy(F.col("score").desc(), "player_id")
    return (long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("score_name", "element_type", "rank", "player_id", "score"))


def predicted_points(players: DataFrame, features=POINT_FEATURES) -> DataFrame:
    """Points of the latest season's players as a linear function, learnt from all earlier seasons, would have them.

    The prediction is null where a statistic isn't finite or there is no earlier season.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c).cast("double")) < F.lit(float("inf")))
             for c in features]
    finite, latest = reduce(Column.__and__, known), players.agg(F.max("season")).scalar()
    weights = fit_linear(players.where(finite & (F.col("season") < latest)), features, "total_points")
    value = F.lit(None).cast("double")
    if weights:
        value = F.when(finite, sum((F.col(c).cast("double") * w for c, w in zip(features, weights[1:])), F.lit(weights[0])))
    return (players.where(F.col("season") == latest)
            .select("player_id", "season", "element_type", "total_points", value.alias("predicted_points"))
            .withColumn("difference", F.col("total_points") - F.col("predicted_points")))


def match_log_rows(cells: DataFrame, competition: str = "Premier League") -> DataFrame:
    """One competition's rows of the match-log cells, typed by column."""
    def cell(label):
        return F.max(F.when(F.col("column") == label, F.col("value")))
    wide = cells.groupBy("page_id", "row_no").agg(
        cell("Competition").alias("_comp"), *[cell(label).alias(name) for name, label, _ in MATCH_LOG_FIELDS])
    out = [F.col("page_id"), F.col("row_no")]
    for name, _, kind in MATCH_LOG_FIELDS:
        text = strip_ws(F.col(name))
        if kind == "date":
            out.append(F.try_to_date(text, "yyyy-MM-dd").alias(name))
        elif kind == "bigint":
            out.append(F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")).alias(name))
        elif kind == "double":
            out.append(F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                              text.try_cast("double")).alias(name))
        else:
            out.append(F.col(name))
    return wide.filter(F.col("_comp") == competition).select(*out)


def expectation_summary(log: DataFrame) -> DataFrame:
    """Goals and assists against expected values per page."""
    agg = log.groupBy("page_id").agg(
        F.sum("goals").alias("goals"), F.sum("xg").alias("xg"), F.sum("npxg").alias("npxg"),
        F.sum("assists").alias("assists"), F.sum("xag").alias("xag"),
        F.avg("goals").alias("avg_goals"), F.avg("xg").alias("avg_xg"))
    return (agg.withColumn("goals_above_npxg", F.col("goals") > F.col("npxg"))
            .withColumn("assists_above_xag", F.col("assists") > F.col("xag")))


# Jobs over a folder of tables -------------------------------------------

def _pages(spark, tables):
    return read_table(spark, tables, "scraped_pages").filter(F.col("http_status") == 200)


def player_value_score(spark: SparkSession, tables: str) -> DataFrame:
    """Goalkeepers ranked by value for cost."""
    return value_scores(read_table(spark, tables, "player_stats"))


def top_players_per_position(spark: SparkSession, tables: str) -> DataFrame:
    """Ten best outfield players per position by two scores."""
    return best_per_position(read_table(spark, tables, "player_stats"))


def player_points_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted and real points of the latest season's players, from a model of the earlier seasons."""
    return predicted_points(read_table(spark, tables, "player_stats"))


def html_table_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of the match-log table of every scraped page."""
    return table_cells(_pages(spark, tables))


def match_log(spark: SparkSession, tables: str) -> DataFrame:
    """Premier League match logs with typed columns."""
    return match_log_rows(html_table_rows(spark, tables))


def actual_vs_expected(spark: SparkSession, tables: str) -> DataFrame:
    """Goals and assists against expectation per page."""
    return expectation_summary(match_log(spark, tables))


# DuckDB statements over the raw tables, used to test the jobs above.

VALUE_SCORES_SQL = """
SELECT player_id, first_name, second_name, goals_scored, assists, total_points, minutes, creativity,
  influence, threat, ict_index, selected_by_percent, now_cost, element_type,
  ict_index / NULLIF(now_cost, 0) AS ict_per_cost,
  total_points / NULLIF(now_cost, 0) AS points_per_cost,
  (ict_index / NULLIF(now_cost, 0)) * (total_points / NULLIF(now_cost, 0)) AS norm
FROM player_stats
WHERE element_type = 'GK' AND ((goals_scored > 1 AND assists > 1) OR total_points > 22)
ORDER BY norm DESC NULLS LAST
"""

BEST_PER_POSITION_SQL = """
WITH s AS (
  SELECT 'ict_per_cost' AS score_name, element_type, player_id, ict_index / NULLIF(now_cost, 0) AS score
  FROM player_stats WHERE element_type IN ('DEF', 'MID', 'FWD')
  UNION ALL
  SELECT 'points_minutes_per_cost', element_type, player_id,
         CAST(total_points * minutes AS DOUBLE) / NULLIF(now_cost, 0)
  FROM player_stats WHERE element_type IN ('DEF', 'MID', 'FWD'))
SELECT score_name, element_type, CAST(rank AS INTEGER) AS rank, player_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY score_name, element_type ORDER BY score DESC, player_id) AS rank
  FROM s WHERE score IS NOT NULL) WHERE rank <= 10
"""
