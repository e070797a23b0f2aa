"""Anomaly scores and identity matching on small made-up data with known answers."""

import datetime as dt

import numpy as np

from linesman.operators.anomaly import robust_scores
from linesman.operators import linkage
from linesman.plans import identity


def test_injected_outlier_is_the_worst_row(spark):
    # Made-up stat rows: player 1 scores 0 or 1 goals, except one entry error of 9.
    rows = [(1, i, i % 2, 90) for i in range(30)] + [(1, 99, 9, 90)]
    rows += [(2, i, 0, 60 + i) for i in range(10)]
    df = spark.createDataFrame(rows, "PlayerID long, MatchID long, Goals int, MinutesPlayed int")
    scored = robust_scores(df, "PlayerID", ["Goals", "MinutesPlayed"]).collect()
    worst = max(scored, key=lambda r: r["anomaly_score"])
    assert (worst["MatchID"], worst["worst_column"]) == (99, "Goals")
    others = [r["anomaly_score"] for r in scored if r["MatchID"] != 99 or r["PlayerID"] != 1]
    assert max(others) < worst["anomaly_score"] / 2


def test_scores_equal_brute_force(spark):
    # Made-up values; exact quantiles on small groups equal the sketch's answers.
    rng = np.random.default_rng(7)
    rows = [(int(g), int(i), int(v)) for g in range(3) for i, v in
            enumerate(rng.integers(0, 10, size=40))]
    df = spark.createDataFrame(rows, "g long, i long, v int")
    got = {(r["g"], r["i"]): r["anomaly_score"]
           for r in robust_scores(df, "g", ["v"], prior_rows=5).collect()}
    values = np.array([r[2] for r in rows], dtype=float)
    sd = values.std(ddof=1)
    for g in range(3):
        own = sorted(r[2] for r in rows if r[0] == g)

        def q(p):
            # 40 rows of the group count against 5 in advance for the whole table.
            of_group, of_all = (v[max(int(np.ceil(p * len(v))) - 1, 0)] for v in (own, sorted(values)))
            return (40 * of_group + 5 * of_all) / 45

        scale = max((q(0.75) - q(0.25)) / 1.349, sd, 1.0)
        for r in rows:
            if r[0] == g:
                assert abs(got[(g, r[1])] - abs(r[2] - q(0.5)) / scale) < 1e-9


PEOPLE = [  # made-up people: (name, birth date, team)
    ("Léa Marchand", dt.date(1995, 3, 2), 1), ("Jonas Weber", dt.date(1990, 7, 14), 2),
    ("Ana Souza", dt.date(1998, 1, 1), 3), ("Piotr Nowak", dt.date(1993, 12, 31), 1),
    ("Ana Sousa", dt.date(1998, 1, 1), 4), ("Mia Koch", dt.date(2001, 5, 5), 2),
]
RESPELT = ["LÉA MARCHAND", "Jonas  Weber ", "Ana Souza", "Piotr Nowka", "Ana Sousa", "Mia Koch"]


def records(spark, names, prefix):
    rows = [(f"{prefix}{i}", i, n, p[1], p[2]) for i, (n, p) in enumerate(zip(names, PEOPLE))]
    return linkage.prepare(spark.createDataFrame(
        rows, "record_id string, player_id long, name string, dob date, team long"))


def test_links_respellings_across_deliveries(spark):
    table = records(spark, [p[0] for p in PEOPLE], "t")
    delivery = records(spark, RESPELT, "w")
    # Made-up roster of distinct people to learn from.
    syllables = ["ka", "lo", "mi", "ren", "dor", "sa", "vi", "tel", "bri", "nu", "ho", "zé"]
    roster = []
    for i in range(400):
        first = syllables[i % 12].title() + syllables[(i // 12) % 12]
        last = syllables[(i * 7) % 12].title() + syllables[(i * 5 + 3) % 12] + syllables[i % 5]
        roster.append((i, f"{first} {last}", i % 20, dt.date(1980 + i % 25, 1 + i % 12, 1 + i % 28), i))
    base = identity.table_records(spark.createDataFrame(
        roster, "PlayerID long, Name string, TeamID long, DateOfBirth date, _row long"))
    matcher = identity.learn(base)
    assert matcher.holdout_accuracy > 0.95
    links = identity.links(matcher, delivery, table).filter("is_match").collect()
    found = {(r["left_record"], r["right_record"]) for r in links}
    assert found == {(f"w{i}", f"t{i}") for i in range(len(PEOPLE))}
