"""Streaming jobs: a change stream equals the batch result across restarts and replays,
and file pickup handles each file once."""

from riskmart.operators import marts
from riskmart.plans import changes as plan
from riskmart.plans import streams
from riskmart.streaming.change_feed import ChangeFeed, run_change_stream
from riskmart.streaming.file_ingest import FileIngest, run_file_stream
from riskmart.sources import delivered as dv


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _stage(spark, df, folder, parts):
    """Write ``df`` as ``parts`` parquet files, one per slice of rows, into ``folder``."""
    pdf = df.toPandas()
    for i in range(parts):
        chunk = pdf.iloc[i::parts]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_change_stream_equals_batch_with_restart_and_replay(spark, data_root, scratch):
    d = f"{data_root}/odd"
    base = spark.read.parquet(f"{d}/wh_languages.parquet")
    fams = spark.read.parquet(f"{d}/wh_families.parquet")
    gens = spark.read.parquet(f"{d}/wh_genera.parquet")
    log = spark.read.parquet(f"{d}/language_changes.parquet")
    # Arrival order differs from seq order: slices interleave the log.
    first, second = f"{scratch}/in", f"{scratch}/in"
    _stage(spark, log, first, 3)
    feed = ChangeFeed(base, fams, gens, f"{scratch}/feed")
    run_change_stream(feed, first, log.schema, f"{scratch}/ckpt", max_files_per_trigger=1)
    # A restart with more files (one of them a replay of everything) resumes from the checkpoint.
    _stage(spark, log, second, 2)
    feed = ChangeFeed(base, fams, gens, f"{scratch}/feed")
    run_change_stream(feed, second, log.schema, f"{scratch}/ckpt", max_files_per_trigger=2)

    expected_wide = marts.denormalize(plan.chg.apply_upserts(base, plan.chg.latest_per_key(log)), fams, gens)
    assert _rows(feed.wide()) == _rows(expected_wide)
    assert _rows(feed.family_mart()) == _rows(marts.family_mart(expected_wide))
    assert feed.versions.current_version() >= 4


def test_file_stream_ingests_each_file_once(spark, data_root, scratch):
    files = spark.read.parquet(f"{data_root}/sf0.01/source_files.parquet")
    _stage(spark, files, f"{scratch}/in", 2)
    ingest = FileIngest(spark, f"{scratch}/out")
    run_file_stream(ingest, f"{scratch}/in", files.schema, f"{scratch}/ckpt", max_files_per_trigger=1)
    run_file_stream(ingest, f"{scratch}/in", files.schema, f"{scratch}/ckpt", max_files_per_trigger=1)
    got = ingest.records()
    assert _rows(got) == _rows(dv.parse_records(files))
    typed = ingest.typed("language")
    assert typed.count() == dv.typed_source(dv.parse_with_header(dv.files_of(files, "language"), dv.SOURCE_COLUMNS["language"]), "language").count()


def test_streams_read_tables_of_several_parts(spark, data_root, scratch):
    for name in ("wh_languages", "wh_families", "wh_genera", "language_changes", "source_files"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (streams.change_feed_refresh, streams.streaming_file_ingest):
        assert _rows(query(spark, scratch)) == _rows(query(spark, f"{data_root}/sf0.001"))


def test_file_stream_ignores_uncommitted_output(spark, data_root, scratch):
    files = spark.read.parquet(f"{data_root}/sf0.001/source_files.parquet")
    # Left by an attempt that died after its files became visible.
    dv.parse_records(files).write.parquet(f"{scratch}/out/records/batch=0/try-0")
    ingest = FileIngest(spark, f"{scratch}/out")
    for _ in range(2):
        ingest.apply_batch(files, 0)
    assert _rows(ingest.records()) == _rows(dv.parse_records(files))


def test_feed_lag_counts_no_arrival_twice_after_a_restart(spark, data_root, scratch):
    arrivals = spark.read.parquet(f"{data_root}/odd/change_arrivals.parquet")
    _stage(spark, arrivals.where("arrival_no % 2 = 0"), f"{scratch}/change_arrivals.parquet", 2)
    streams.change_feed_lag(spark, scratch, f"{scratch}/out")
    _stage(spark, arrivals.where("arrival_no % 2 = 1"), f"{scratch}/change_arrivals.parquet", 1)
    for _ in range(2):
        got = streams.change_feed_lag(spark, scratch, f"{scratch}/out")
        assert _rows(got) == _rows(streams.change_feed_lag(spark, f"{data_root}/odd"))
