import pytest

from cairn.plans import matches
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (matches.prepare_match_rows, matches.PREPARE_MATCH_ROWS_SQL),
    (matches.team_roster, matches.TEAM_ROSTER_SQL),
    (matches.team_games, matches.TEAM_GAMES_SQL),
    (matches.game_history, matches.GAME_HISTORY_SQL),
    (matches.match_history, matches.MATCH_HISTORY_SQL),
    (matches.headline_metrics, matches.HEADLINE_METRICS_SQL),
    (matches.top_picks, matches.TOP_PICKS_SQL),
    (matches.top_bans, matches.TOP_BANS_SQL),
    (matches.most_picked_and_banned, matches.MOST_PICKED_AND_BANNED_SQL),
    (matches.player_metric_series, matches.PLAYER_METRIC_SERIES_SQL),
    (matches.champion_presence, matches.CHAMPION_PRESENCE_SQL),
    (matches.match_stats_long, matches.MATCH_STATS_LONG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_match_sql(spark, scale, fn, sql):
    base = data_dir(scale)
    assert_matches(fn(spark, base), duck(base), sql)


def test_unknown_metric_fails(spark):
    with pytest.raises(ValueError):
        matches.player_metric_series(spark, data_dir("sf0.001"), metric="gold")
