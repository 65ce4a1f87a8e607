"""Professional match analytics: rosters, games, opponents, results, picks and bans.

The raw table mixes one row per player per game with one team-total row per game and side
(``player_name`` null, ``position`` 'team'). Exact repeated rows are load artefacts and count once.
Every question is answered for all teams at once; team, split and playoff filters are optional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.relational import rows_at_extreme, top_k_with_ties
from cairn.sources.storage import scratch_path
from cairn.sources.tables import SCHEMAS, load

# Role order for rosters: top, mid, bot, sup, jng; anything else sorts after them.
ROLE_ORDER = ["top", "mid", "bot", "sup", "jng"]
METRICS = ["kills", "deaths", "assists", "kda", "total_cs", "minion_kills", "monster_kills"]
BAN_SLOTS = ["ban_1", "ban_2", "ban_3", "ban_4", "ban_5"]


def guarded_kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """(kills + assists) / deaths with zero deaths counted as one, rounded to 2 decimals."""
    return F.round((kills + assists) / F.when(deaths == 0, F.lit(1)).otherwise(deaths), 2).cast("double")


def match_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw match rows."""
    return load(spark, base_dir, "match_rows").dropDuplicates()


def prepared_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = match_rows(spark, base_dir)
    cols = [F.to_date("date").alias("date") if c == "date" else F.col(c) for c in SCHEMAS["match_rows"].names]
    out = raw.select(*cols, guarded_kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"),
                     F.col("player_name").isNull().alias("is_team_row"))
    names = [c for c in SCHEMAS["match_rows"].names if c != "winner"]
    at = names.index("total_cs")
    return out.select(*names[:at], "kda", *names[at:], "winner", "is_team_row")


def prepare_match_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rows with calendar date and KDA, written as player rows and team-total rows.

    Each run writes a fresh folder through Spark's commit protocol, so reruns never double rows.
    """
    rows = prepared_rows(spark, base_dir)
    root = out_dir or scratch_path(spark, "match_rows")
    rows.where(~F.col("is_team_row")).write.mode("errorifexists").parquet(f"{root}/players")
    rows.where(F.col("is_team_row")).write.mode("errorifexists").parquet(f"{root}/team_totals")
    return spark.read.parquet(f"{root}/players").unionByName(spark.read.parquet(f"{root}/team_totals"))


PREPARE_MATCH_ROWS_SQL = """
SELECT game_id, date::DATE AS date, split, playoffs, game, side, team_name, player_name, position, champion,
       ban_1, ban_2, ban_3, ban_4, ban_5, kills, deaths, assists,
       round((kills + assists) / (CASE WHEN deaths = 0 THEN 1 ELSE deaths END), 2)::DOUBLE AS kda,
       total_cs, minion_kills, monster_kills, winner, player_name IS NULL AS is_team_row
FROM (SELECT DISTINCT * FROM match_rows)
"""


def _players(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_rows(spark, base_dir).where(F.col("player_name").isNotNull())


def team_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players and positions per team, with each player's distinct games for the team, in role order."""
    p = _players(spark, base_dir)
    combos = p.select("team_name", "player_name", "position").distinct()
    games = p.groupBy("team_name", "player_name").agg(F.count_distinct("game_id").alias("games"))
    pos_order = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in ROLE_ORDER]), F.col("position")).cast("int"), F.lit(0))
    pos_order = F.when(pos_order == 0, F.lit(len(ROLE_ORDER) + 1)).otherwise(pos_order)
    out = combos.join(games, ["team_name", "player_name"]).withColumn("position_order", pos_order.cast("int"))
    w = Window.partitionBy("team_name").orderBy("position_order", "player_name", "position")
    return out.select("team_name", "position", "player_name", "games", "position_order",
                      F.row_number().over(w).cast("int").alias("row_order"))


TEAM_ROSTER_SQL = """
WITH p AS (SELECT DISTINCT * FROM match_rows WHERE player_name IS NOT NULL),
c AS (SELECT DISTINCT team_name, player_name, position FROM p),
g AS (SELECT team_name, player_name, count(DISTINCT game_id) AS games FROM p GROUP BY 1, 2),
o AS (SELECT c.team_name, c.position, c.player_name, g.games,
             (CASE c.position WHEN 'top' THEN 1 WHEN 'mid' THEN 2 WHEN 'bot' THEN 3 WHEN 'sup' THEN 4
                              WHEN 'jng' THEN 5 ELSE 6 END)::INTEGER AS position_order
      FROM c JOIN g USING (team_name, player_name))
SELECT *, (row_number() OVER (PARTITION BY team_name ORDER BY position_order, player_name, position))::INTEGER
  AS row_order FROM o
"""


def team_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (team, game) pairs from player and team-total rows."""
    return load(spark, base_dir, "match_rows").select("team_name", "game_id").distinct()


TEAM_GAMES_SQL = "SELECT DISTINCT team_name, game_id FROM match_rows"


def _filtered(df: DataFrame, split: str | None, playoffs: bool | None) -> DataFrame:
    """Apply only the filters that are set, so they reach the scan as pushed predicates."""
    if split is not None:
        df = df.where(F.col("split") == split)
    if playoffs is not None:
        df = df.where(F.col("playoffs") == F.lit(playoffs))
    return df


def game_history(
    spark: SparkSession, base_dir: str, split: str | None = None, playoffs: bool | None = None
) -> DataFrame:
    """Each team's games with the opponent, the opponent's side and whether the team won."""
    raw = _filtered(load(spark, base_dir, "match_rows"), split, playoffs)
    sides = raw.select("game_id", "date", "split", "playoffs", "game", "side", "team_name", "winner").distinct()
    mine = sides.select("team_name", "game_id").distinct()
    opp = sides.select(
        "game_id", F.to_date("date").alias("date"), "split", "playoffs", "game",
        F.col("team_name").alias("opponent"), F.col("side").alias("opponent_side"), F.col("winner").alias("_ow"),
    )
    j = mine.join(opp, "game_id").where(F.col("team_name") != F.col("opponent"))
    return j.select("team_name", "game_id", "date", "split", "playoffs", "game", "opponent", "opponent_side",
                    (~F.col("_ow")).alias("won"))


GAME_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT game_id, date, split, playoffs, game, side, team_name, winner FROM match_rows),
m AS (SELECT DISTINCT team_name, game_id FROM s)
SELECT m.team_name, m.game_id, o.date::DATE AS date, o.split, o.playoffs, o.game, o.team_name AS opponent,
       o.side AS opponent_side, NOT o.winner AS won
FROM m JOIN s o ON o.game_id = m.game_id AND o.team_name <> m.team_name
"""


def match_history(
    spark: SparkSession, base_dir: str, split: str | None = None, playoffs: bool | None = None
) -> DataFrame:
    """Wins and losses per team, date, opponent, split and playoff flag, and whether the team took the day."""
    h = game_history(spark, base_dir, split, playoffs)
    g = h.groupBy("team_name", "date", "opponent", "split", "playoffs").agg(
        F.count_if(F.col("won")).alias("wins"), F.count_if(~F.col("won")).alias("losses")
    )
    return g.withColumn("winner", F.col("wins") > F.col("losses"))


MATCH_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT game_id, date, split, playoffs, game, side, team_name, winner FROM match_rows),
m AS (SELECT DISTINCT team_name, game_id FROM s),
h AS (SELECT m.team_name, o.date::DATE AS date, o.split, o.playoffs, o.team_name AS opponent, NOT o.winner AS won
      FROM m JOIN s o ON o.game_id = m.game_id AND o.team_name <> m.team_name)
SELECT team_name, date, opponent, split, playoffs, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS losses,
       count(*) FILTER (WHERE won) > count(*) FILTER (WHERE NOT won) AS winner
FROM h GROUP BY 1, 2, 3, 4, 5
"""


def headline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct players, games, teams and champions; kills and deaths summed over team-total rows."""
    r = match_rows(spark, base_dir)
    team = F.col("player_name").isNull()
    return r.agg(
        F.count_distinct("player_name").alias("no_players"),
        F.count_distinct("game_id").alias("no_games"),
        F.count_distinct("team_name").alias("no_teams"),
        F.count_distinct("champion").alias("total_champs"),
        F.sum(F.when(team, F.col("kills"))).cast("long").alias("total_kills"),
        F.sum(F.when(team, F.col("deaths"))).cast("long").alias("total_deaths"),
    )


HEADLINE_METRICS_SQL = """
SELECT count(DISTINCT player_name) AS no_players, count(DISTINCT game_id) AS no_games,
       count(DISTINCT team_name) AS no_teams, count(DISTINCT champion) AS total_champs,
       (sum(kills) FILTER (WHERE player_name IS NULL))::BIGINT AS total_kills,
       (sum(deaths) FILTER (WHERE player_name IS NULL))::BIGINT AS total_deaths
FROM (SELECT DISTINCT * FROM match_rows)
"""


def pick_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _players(spark, base_dir).where(F.col("champion").isNotNull())
    return p.groupBy(F.col("champion")).agg(F.count(F.lit(1)).alias("times_picked"))


def ban_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = match_rows(spark, base_dir).where(F.col("player_name").isNull())
    bans = t.select(F.explode(F.array(*[F.col(c) for c in BAN_SLOTS])).alias("champion")).where(
        F.col("champion").isNotNull()
    )
    return bans.groupBy("champion").agg(F.count(F.lit(1)).alias("times_banned"))


def top_picks(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The most picked champions, keeping ties at the cut."""
    return top_k_with_ties(pick_counts(spark, base_dir), "times_picked", k)


TOP_PICKS_SQL = """
WITH c AS (SELECT champion, count(*) AS times_picked FROM (SELECT DISTINCT * FROM match_rows)
           WHERE player_name IS NOT NULL AND champion IS NOT NULL GROUP BY champion)
SELECT * FROM c WHERE times_picked >= (SELECT min(times_picked) FROM (SELECT times_picked FROM c ORDER BY 1 DESC LIMIT 5))
"""


def top_bans(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The most banned champions over the five ban slots of team-total rows, ties kept."""
    return top_k_with_ties(ban_counts(spark, base_dir), "times_banned", k)


_BANS_SQL = """
WITH t AS (SELECT DISTINCT * FROM match_rows WHERE player_name IS NULL),
b AS (SELECT ban_1 AS champion FROM t UNION ALL SELECT ban_2 FROM t UNION ALL SELECT ban_3 FROM t
      UNION ALL SELECT ban_4 FROM t UNION ALL SELECT ban_5 FROM t),
c AS (SELECT champion, count(*) AS times_banned FROM b WHERE champion IS NOT NULL GROUP BY champion)
"""
TOP_BANS_SQL = _BANS_SQL + """
SELECT * FROM c WHERE times_banned >= (SELECT min(times_banned) FROM (SELECT times_banned FROM c ORDER BY 1 DESC LIMIT 5))
"""


def _tied_label(counts: DataFrame, value: str, name: str) -> DataFrame:
    top = rows_at_extreme(counts, value)
    return top.agg(F.array_join(F.array_sort(F.collect_list("champion")), " & ").alias(name))


def most_picked_and_banned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels naming the most picked and most banned champions, ties joined by ' & '."""
    picked = _tied_label(pick_counts(spark, base_dir), "times_picked", "most_picked")
    banned = _tied_label(ban_counts(spark, base_dir), "times_banned", "most_banned")
    return picked.select("most_picked", banned.scalar().alias("most_banned"))


MOST_PICKED_AND_BANNED_SQL = _BANS_SQL + """,
p AS (SELECT champion, count(*) AS times_picked FROM (SELECT DISTINCT * FROM match_rows)
      WHERE player_name IS NOT NULL AND champion IS NOT NULL GROUP BY champion)
SELECT (SELECT string_agg(champion, ' & ' ORDER BY champion) FROM p WHERE times_picked = (SELECT max(times_picked) FROM p))
         AS most_picked,
       (SELECT string_agg(champion, ' & ' ORDER BY champion) FROM c WHERE times_banned = (SELECT max(times_banned) FROM c))
         AS most_banned
"""


def player_metric_series(
    spark: SparkSession,
    base_dir: str,
    metric: str = "kills",
    split: str | None = None,
    position: str | None = None,
    playoffs: bool | None = None,
) -> DataFrame:
    """A per-game metric for every player over time, with the day's range across players of the same position."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {METRICS}")
    p = _filtered(_players(spark, base_dir), split, playoffs)
    if position is not None:
        p = p.where(F.col("position") == position)
    value = guarded_kda(F.col("kills"), F.col("deaths"), F.col("assists")) if metric == "kda" else F.col(metric)
    p = p.select("player_name", "team_name", "position", "game_id", F.to_date("date").alias("date"),
                 value.cast("double").alias("value"))
    bands = p.groupBy("date", "position").agg(F.min("value").alias("band_min"), F.max("value").alias("band_max"))
    return p.join(bands, ["date", "position"], "left").select(
        "player_name", "team_name", "position", "game_id", "date", "value", "band_min", "band_max"
    )


PLAYER_METRIC_SERIES_SQL = """
WITH p AS (SELECT player_name, team_name, position, game_id, date::DATE AS date, kills::DOUBLE AS value
           FROM (SELECT DISTINCT * FROM match_rows) WHERE player_name IS NOT NULL)
SELECT player_name, team_name, position, game_id, date, value,
       min(value) OVER (PARTITION BY date, position) AS band_min, max(value) OVER (PARTITION BY date, position) AS band_max
FROM p
"""


def match_stats_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player kills, deaths and assists as rows: one per player, game and statistic."""
    p = _players(spark, base_dir).select("game_id", "side", "position", "player_name", "team_name",
                                         "kills", "deaths", "assists")
    return p.unpivot(["game_id", "side", "position", "player_name", "team_name"], ["kills", "deaths", "assists"],
                     "stat", "value")


MATCH_STATS_LONG_SQL = """
WITH p AS (SELECT DISTINCT * FROM match_rows WHERE player_name IS NOT NULL)
SELECT game_id, side, position, player_name, team_name, 'kills' AS stat, kills AS value FROM p
UNION ALL SELECT game_id, side, position, player_name, team_name, 'deaths', deaths FROM p
UNION ALL SELECT game_id, side, position, player_name, team_name, 'assists', assists FROM p
"""


def champion_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Picks, wins and bans of each champion, and the share of games in which it was picked or banned."""
    t = match_rows(spark, base_dir)
    picks = t.where("player_name is not null").select(
        "game_id", "champion", F.lit(1).alias("pick"), F.col("winner").cast("int").alias("win"), F.lit(0).alias("ban"))
    bans = t.where("player_name is null").select(
        "game_id", F.explode(F.array(*BAN_SLOTS)).alias("champion"), F.lit(0).alias("pick"), F.lit(0).alias("win"), F.lit(1).alias("ban"))
    games = picks.union(bans).where("champion is not null").groupBy("champion", "game_id").agg(
        *(F.sum(c).alias(c) for c in ("pick", "win", "ban")))
    played = t.agg(F.count_distinct("game_id")).scalar()
    return games.groupBy("champion").agg(
        F.sum("pick").alias("picks"), F.sum("win").alias("wins"), F.sum("ban").alias("bans"), F.count("*").alias("games")).select(
        "champion", "picks", "wins", F.try_divide("wins", "picks").alias("win_rate"), "bans", (F.col("games") / played).alias("presence"))


CHAMPION_PRESENCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM match_rows),
e AS (SELECT game_id, champion, 1 AS pick, winner::INT AS win, 0 AS ban FROM t WHERE player_name IS NOT NULL
      UNION ALL
      SELECT game_id, unnest([ban_1, ban_2, ban_3, ban_4, ban_5]), 0, 0, 1 FROM t WHERE player_name IS NULL)
SELECT champion, sum(pick)::BIGINT AS picks, sum(win)::BIGINT AS wins, sum(win) / nullif(sum(pick), 0) AS win_rate,
       sum(ban)::BIGINT AS bans, count(DISTINCT game_id) / (SELECT count(DISTINCT game_id) FROM t) AS presence
FROM e WHERE champion IS NOT NULL GROUP BY champion
"""
