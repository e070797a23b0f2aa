"""Team ratings against a dense least-squares solution of the same matches."""

import numpy as np
import pytest

from linesman.plans import cleaning, ratings
from tests.compare import data_dir


def expected(matches):
    """Ratings by team, each group's mean at 100."""
    played = [(h, a, x - y) for h, a, x, y in matches if x is not None and y is not None]
    edge = np.mean([m for _, _, m in played])
    group = {t: t for h, a, _ in played for t in (h, a)}
    for _ in group:
        for h, a, _ in played:
            group[h] = group[a] = min(group[h], group[a])
    teams = sorted(group)
    design = np.zeros((len(played), len(teams)))
    for row, (h, a, _) in zip(design, played):
        row[teams.index(h)] += 1
        row[teams.index(a)] -= 1
    found = np.linalg.lstsq(design, np.array([m - edge for _, _, m in played]), rcond=None)[0]
    mean = {g: np.mean([x for t, x in zip(teams, found) if group[t] == g]) for g in set(group.values())}
    return {t: (x - mean[group[t]] + 100, sum(t in m[:2] for m in played), group[t])
            for t, x in zip(teams, found)}


def check(got, want):
    got = {r["TeamID"]: r for r in got.collect()}
    assert got.keys() == want.keys()
    for team, (rating, matches, group) in want.items():
        assert got[team]["rating"] == pytest.approx(rating, abs=1e-8)
        assert (got[team]["matches"], got[team]["group_id"]) == (matches, group)


COLUMNS = ["HomeTeamID", "AwayTeamID", "HomeScore", "AwayScore"]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_ratings_equal_dense_solution(spark, name):
    matches = cleaning.clean_matches(spark, data_dir(name)).select(*COLUMNS)
    check(ratings.team_strength_ratings(spark, data_dir(name)), expected([tuple(r) for r in matches.collect()]))


def test_long_chains_and_separate_groups(spark):
    rows = [(t, t + 1, t % 4, 1) for t in range(1, 15)] + [(30, 31, 2, 0), (31, 30, 1, 1), (40, 41, None, 1)]
    check(ratings.rate_teams(spark.createDataFrame(rows, "HomeTeamID long, AwayTeamID long, HomeScore int, "
                                                         "AwayScore int")), expected(rows))


def test_no_matches_and_equal_teams(spark):
    schema = "HomeTeamID long, AwayTeamID long, HomeScore int, AwayScore int"
    assert ratings.rate_teams(spark.createDataFrame([], schema)).count() == 0
    drawn = [(1, 2, 1, 1), (2, 1, 1, 1)]
    check(ratings.rate_teams(spark.createDataFrame(drawn, schema)), expected(drawn))
