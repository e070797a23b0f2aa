"""Results depend only on values and source order, not on files or partitions."""

from pyspark.sql import functions as F

from linesman.plans import cleaning, reports
from tests.compare import data_dir, normalized

TABLES = ("teams", "players", "matches", "player_stats", "player_transfers")


def reshuffled_copy(spark, source, folder):
    for t in TABLES:
        df = spark.read.parquet(f"{source}/{t}.parquet")
        df.repartition(5, F.xxhash64(*df.columns)).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_results_do_not_depend_on_file_layout(spark, scratch):
    source = data_dir("odd")
    copy = reshuffled_copy(spark, source, scratch)
    for job in (reports.player_profile, cleaning.clean_players, cleaning.clean_matches,
                cleaning.quality_issues, cleaning.clean_transfers):
        a = normalized(tuple(r) for r in job(spark, source).collect())
        b = normalized(tuple(r) for r in job(spark, copy).collect())
        assert a == b, job.__name__


def test_cleaning_is_idempotent(spark, scratch):
    from linesman.plans import football as fb
    from linesman.sources.tables import read_football

    st = fb.stage(read_football(spark, data_dir("odd")))
    once = fb.clean(st, fb.CASCADE)
    for name, df in {"teams": once.teams, "players": once.players, "matches": once.matches,
                     "player_stats": once.stats.select(*cleaning.STATS_COLUMNS),
                     "player_transfers": once.transfers}.items():
        if name == "players":
            df = df.withColumn("ContractUntil", F.date_format("ContractUntil", "yyyy-MM-dd HH:mm:ss"))
        df.write.parquet(f"{scratch}/{name}.parquet")
    again = fb.clean(fb.stage(read_football(spark, scratch)), fb.CASCADE)
    assert again.stats.count() == once.stats.count()
    assert again.transfers.count() == once.transfers.count()
    assert again.players.count() == once.players.count()
    assert again.matches.count() == once.matches.count()


def test_cascade_leaves_no_orphans(spark):
    from linesman.plans import football as fb
    from linesman.plans.refresh import orphan_audit_of
    from linesman.sources.tables import read_football

    cleaned = fb.clean(fb.stage(read_football(spark, data_dir("odd"))), fb.CASCADE).by_table()
    assert [r["orphan_rows"] for r in orphan_audit_of(cleaned).collect()] == [0] * 8
