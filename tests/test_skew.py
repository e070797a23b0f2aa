"""Salting hot keys gives the same rows as the plain joins."""

from linesman.operators import integrity as fk
from linesman.operators.anomaly import robust_scores
from linesman.operators.dedup import keep_first
from linesman.plans import football as fb
from linesman.plans import refresh, reports
from linesman.sources.tables import read_football
from tests import golden
from tests.compare import data_dir, normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def setup(spark):
    inputs = read_football(spark, data_dir("odd"))
    keys = fk.key_domain(keep_first(inputs.players, ["PlayerID"]), "PlayerID", unique=True)
    hot = fk.hot_keys(inputs.stats, "PlayerID", min_rows=1000)
    return inputs.stats, keys, hot


def test_hot_keys_are_exactly_the_big_groups(spark):
    stats, _, hot = setup(spark)
    counts = {r["PlayerID"]: r["count"] for r in stats.groupBy("PlayerID").count().collect()}
    expected = {k for k, n in counts.items() if k is not None and n > 1000}
    assert {r["PlayerID"] for r in hot.collect()} == expected
    assert 4100000007 in expected


def test_salted_semi_join_equals_plain(spark):
    stats, keys, hot = setup(spark)
    assert rows(fk.keep_known_salted(stats, "PlayerID", keys, hot)) == \
        rows(fk.keep_known(stats, "PlayerID", keys))


def test_salted_marking_equals_plain(spark):
    stats, keys, hot = setup(spark)
    assert rows(fk.mark_missing_salted(stats, "PlayerID", keys, "m", hot)) == \
        rows(fk.mark_missing(stats, "PlayerID", keys, "m"))


def test_salted_lookup_keeps_every_row(spark):
    stats, _, _ = setup(spark)
    a = robust_scores(stats, "PlayerID", ["Goals"], hot_rows=1000)
    b = robust_scores(stats, "PlayerID", ["Goals"], hot_rows=10 ** 12)
    assert rows(a) == rows(b)
    assert a.count() == stats.count()


def test_hot_rows_are_not_shuffled(spark):
    stats, keys, hot = setup(spark)
    plan = fk.keep_known_salted(stats, "PlayerID", keys, hot)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_checks_in_place_equal_plain_ones(spark):
    rows_in = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "d"), (4, "e"), (4, None)]
    df = spark.createDataFrame(rows_in, "k long, v string")
    keys = spark.createDataFrame([(1,), (3,), (9,)], "id long")
    for most in (fk.MOST_STRAYS, 0):
        assert rows(fk.keep_known_in_place(df, "k", keys, most)) == rows(fk.keep_known(df, "k", keys))
        assert rows(fk.mark_missing_in_place(df, "k", keys, "m", most)) == rows(fk.mark_missing(df, "k", keys, "m"))


def test_stat_rows_are_checked_without_a_shuffle(spark):
    staged = fb.stage(read_football(spark, data_dir("odd")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large key tables
    try:
        for df in (fb.clean(staged).stats, fb.rejected_stats(staged)):
            assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keys_are_compared_once_each(spark, monkeypatch):
    plans, store = [], fk.staged

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, purpose)
    monkeypatch.setattr(fk, "staged", noted)
    df = spark.range(100).selectExpr("id % 4 as k")
    assert fk.mark_missing_in_place(df, "k", spark.range(3), "m").filter("m").count() == 25
    # In one plan, the join would be moved below the distinct, to every row.
    assert plans and not any("Aggregate" in p and "LeftAnti" in p for p in plans)


def test_hashes_are_counted_before_they_meet_the_parents(spark, scratch):
    tables = fb.clean(fb.stage(read_football(spark, golden.write_golden(spark, scratch)))).by_table()
    assert "LeftAnti" not in refresh.approx_orphans_of(tables)._jdf.queryExecution().optimizedPlan().toString()


def test_stat_rows_are_counted_without_a_shuffle_by_match(spark, scratch):
    source = golden.write_golden(spark, scratch)
    staged = fb.stage(read_football(spark, source))
    stats = fb.clean(staged).stats
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large key tables
    try:
        for df in (fb.profile_stats(staged), fb._stats_by_player(staged, {"known": staged.match_keys}),
                   reports.approx_minutes_quantiles(spark, source),
                   fk.orphan_counts(stats, [("PlayerID", staged.player_keys), ("MatchID", staged.match_keys)],
                                    in_place=True)):
            assert "hashpartitioning(MatchID" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_players_are_told_apart_only_in_matches_with_many_rows(spark, scratch):
    source = golden.write_golden(spark, scratch)
    plan = reports.stat_rows_per_match_check(spark, source)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
