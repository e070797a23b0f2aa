"""Streaming jobs end equal to their batch counterparts, across restarts."""

import shutil

from pyspark.sql import functions as F

from linesman.plans import cleaning, football, reports
from linesman.sources import workbooks
from linesman.sources.tables import read_football
from linesman.streaming import changelog, stats, transfers
from linesman.streaming import workbooks as stream_workbooks
from tests.compare import data_dir, normalized


def same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    assert normalized(tuple(r) for r in a.collect()) == normalized(tuple(r) for r in b.collect())


def test_clean_stream_equals_batch(spark, scratch):
    source = data_dir("odd")
    same(stats.stream_player_stats_clean(spark, source, root=scratch),
         cleaning.clean_player_stats(spark, source))
    want = cleaning.fk_filter_player_stats(spark, source)
    rejected = changelog.rows(spark, f"{scratch}/output/quarantine",
                              cleaning.STATS_COLUMNS + ["player_missing", "match_missing"], like=want)
    same(rejected, want)


def test_rule_counts_stream(spark, scratch):
    source = data_dir("odd")
    got = stats.stream_rule_counts(spark, source, root=scratch).collect()[0]
    issues = {r["Seq"]: r["AffectedRows"]
              for r in cleaning.quality_issues(spark, source).collect()}
    total = read_football(spark, source).stats.count()
    assert (got["rows_seen"], got["red_cards_capped"], got["fk_rejected"], got["rows_kept"]) == (
        total, issues[3], issues[6], total - issues[6])


def test_totals_stream_equals_batch(spark, scratch):
    source = data_dir("odd")
    clean = cleaning.clean_player_stats(spark, source)
    want = clean.groupBy("PlayerID").agg(
        F.count(F.lit(1)).alias("stat_rows"),
        F.coalesce(F.sum("Goals"), F.lit(0)).cast("long").alias("goals"),
        F.coalesce(F.sum("Assists"), F.lit(0)).cast("long").alias("assists"),
        F.coalesce(F.sum("MinutesPlayed"), F.lit(0)).cast("long").alias("minutes"),
        F.max("RecordedAt").alias("last_recorded"))
    same(stats.stream_player_totals(spark, source, root=scratch), want)


def test_transfer_dedup_stream_equals_batch(spark, scratch):
    source = data_dir("odd")
    same(transfers.stream_transfer_dedup(spark, source, root=scratch),
         cleaning.dedup_transfers(spark, source))


def test_match_day_stream_equals_batch(spark, scratch):
    source = data_dir("odd")
    got = stats.stream_stats_by_match_day(spark, source, root=scratch)
    inputs = read_football(spark, source)
    matches = cleaning.dedup_matches(spark, source).select("MatchID", "MatchDate")
    on_time = (inputs.stats.join(matches, "MatchID").filter(F.col("MatchDate").isNotNull())
               .filter(F.col("RecordedAt") <= F.col("MatchDate") + F.expr("INTERVAL 30 DAYS")))
    want = on_time.groupBy(F.to_date("MatchDate").alias("match_day")).agg(
        F.count(F.lit(1)).alias("stat_rows"),
        F.coalesce(F.sum("Goals"), F.lit(0)).cast("long").alias("goals"),
        F.coalesce(F.sum("MinutesPlayed"), F.lit(0)).cast("long").alias("minutes"))
    same(got, want)
    late = spark.read.parquet(f"{scratch}/output/late")
    same(late, reports.late_stat_rows(spark, source))


def test_workbook_stream_equals_batch(spark, scratch):
    source = data_dir("sf0.1")
    same(stream_workbooks.workbook_stream_ingest(spark, source, root=scratch),
         workbooks.workbook_extract(spark, source, quarantine=f"{scratch}/q"))


def test_profile_stream_equals_batch(spark, scratch):
    source = data_dir("odd")
    same(stats.stream_player_profile(spark, source, root=scratch),
         reports.player_profile(spark, source))


def test_restart_neither_loses_nor_doubles_rows(spark, scratch, tmp_path):
    """Stat rows land as many files; the job stops half-way and resumes."""
    source = data_dir("sf0.01")
    inputs = read_football(spark, source)
    landing = tmp_path / "landing"
    parts = inputs.stats.repartition(8, F.xxhash64(*inputs.stats.columns))
    parts.write.parquet(str(tmp_path / "all"))
    files = sorted(p for p in (tmp_path / "all").iterdir() if p.suffix == ".parquet")
    landing.mkdir()
    side = stats.static_side(inputs)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    totals_out, totals_ckpt = f"{scratch}/totals", f"{scratch}/totals_ckpt"
    for batch in (files[:3], files[3:]):
        for f in batch:
            f.rename(landing / f.name)
        stream = stats.stats_stream(spark, str(landing), inputs.stats.schema,
                                    max_files_per_trigger=2)
        stats._run(stats.clean_stats_stream(stream, side, out, ckpt))
        stats._run(stats.totals_stream(stream, side, totals_out, totals_ckpt))
    same(changelog.rows(spark, f"{out}/kept", cleaning.STATS_COLUMNS, inputs.stats),
         cleaning.clean_player_stats(spark, source))
    totals = changelog.latest(spark, totals_out, ["PlayerID"], stats.TOTALS_COLUMNS)
    want = cleaning.clean_player_stats(spark, source).groupBy("PlayerID").agg(
        F.count(F.lit(1)).alias("stat_rows"))
    same(totals.select("PlayerID", "stat_rows"), want)


def test_xlsx_stream_ingests_each_workbook_once(spark, scratch, tmp_path):
    import collections

    from tests.xlsx import write_xlsx

    source = spark.read.parquet(f"{data_dir('sf0.1')}/sheet_rows.parquet")
    by_file = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in source.collect():
        by_file[r["SourceFile"]][r["SheetName"]].append((r["RowNumber"], list(r["Cells"])))
    landing = tmp_path / "landing"
    landing.mkdir()
    names = sorted(by_file)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for wave in (names[: len(names) // 2], names[len(names) // 2:]):
        for name in wave:
            write_xlsx(str(landing / name), {s: sorted(v) for s, v in by_file[name].items()})
        stream = stream_workbooks.xlsx_stream(spark, str(landing), max_files_per_trigger=3)
        stats._run(stream_workbooks.ingest_stream(stream, out, ckpt))
    want = workbooks.extract(source)[0]
    same(changelog.rows(spark, f"{out}/rows", stream_workbooks.ROW_COLUMNS, want), want)


def test_reading_the_latest_rows_skips_old_batches(spark, scratch):
    path, last = f"{scratch}/log", {}
    for batch in range(25):
        rows = [(key, batch) for key in range(batch % 7, 30, 7)]
        last |= dict(rows)
        for _ in range(1 + (batch == 19)):  # one batch is replayed
            changelog.write_batch(spark.createDataFrame(rows, "k long, v long"), path, batch, keys=["k"])
    # What the last snapshot covers is not read again.
    for batch in range(20):
        shutil.rmtree(f"{path}/batch={batch}")
    found = changelog.latest(spark, path, ["k"], ["k", "v"])
    assert {r["k"]: r["v"] for r in found.collect()} == last


def test_current_club_follows_earlier_copies_across_restarts(spark, scratch, tmp_path):
    """Transfers land last rows first, so that earlier copies keep replacing later ones."""
    source = data_dir("odd")
    inputs = read_football(spark, source)
    staged = football.stage(inputs)
    landing, out = tmp_path / "landing", f"{scratch}/out"
    rows = sorted(r["_row"] for r in inputs.transfers.select("_row").collect())
    edges = [rows[len(rows) * tenth // 10] for tenth in (0, 1, 3, 5, 8)] + [rows[-1] + 1]
    for turn, (start, end) in enumerate(reversed(list(zip(edges, edges[1:])))):
        some = inputs.transfers.filter((F.col("_row") >= start) & (F.col("_row") < end))
        some.coalesce(1).write.mode("append").parquet(str(landing))
        if turn == 2:
            continue  # two files wait for the next start
        stream = stats.stats_stream(spark, str(landing), inputs.transfers.schema, max_files_per_trigger=1)
        stats._run(transfers.current_club_stream(stream, staged, out, f"{scratch}/ckpt"))
    same(transfers.current_clubs(football.clean(staged).players, out),
         transfers.stream_current_club(spark, source, root=f"{scratch}/once"))
