"""Streaming jobs on manifest rows made up here, fed through a file stream."""

import datetime as dt
import os
import tempfile


from genesieve.streaming import uploads as U

UTC = dt.timezone.utc


def _at(y, m, day):
    return dt.datetime(y, m, day, 12, tzinfo=UTC)


def _manifest_rows():
    # Made-up uploads: (file, study, sample, sequenced_at, uploaded_at).
    d = _at
    return [
        ("f1", "S1", "B1", d(2025, 1, 6), d(2025, 1, 10)),
        ("f2", "S1", "B2", d(2025, 1, 7), d(2025, 1, 11)),
        ("f3", "S2", "B3", d(2025, 6, 1), d(2025, 6, 5)),
        ("f4", "S1", "B4", d(2025, 1, 8), d(2025, 6, 6)),  # more than 90 days before June 1: late
        ("f5", "S1", "B1", d(2025, 3, 10), d(2025, 6, 7)),  # within 90 days: kept
        ("f6", "S2", "B5", None, d(2025, 6, 8)),  # no sequencing time: dropped
        ("f7", "S2", "B6", d(2025, 9, 1), d(2025, 9, 2)),
        ("f8", "S2", "B7", d(2025, 6, 2), d(2025, 9, 3)),  # 91 days before September 1: late
    ]


def _stage(spark, rows, per_file):
    folder = tempfile.mkdtemp(prefix="manifest-")
    schema = "file_name string, study_id string, biospecimen_id string, sequenced_at timestamp, uploaded_at timestamp"
    for i in range(0, len(rows), per_file):
        path = os.path.join(folder, f"{i:04d}")
        spark.createDataFrame(rows[i : i + per_file], schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + i, 1_600_000_000 + i))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
    return stream


def _expected(rows):
    high, kept = None, []
    for f, st, b, seq, up in sorted(rows, key=lambda r: (r[4], r[0])):
        if seq is None:
            continue
        if high is None or seq >= high - dt.timedelta(days=90):
            kept.append((st, b, seq))
        high = seq if high is None or seq > high else high
    out = {}
    for st, b, seq in kept:
        days = (seq - dt.datetime(1970, 1, 1, tzinfo=UTC)).days // 7 * 7
        start = dt.datetime(1970, 1, 1) + dt.timedelta(days=days)
        n, samples = out.get((st, start), (0, set()))
        out[(st, start)] = (n + 1, samples | {b})
    return {k: (n, len(s)) for k, (n, s) in out.items()}


def _windows(spark, out):
    return {(r["study_id"], r["window_start"]): (r["n_files"], r["n_samples"]) for r in U.read_upload_windows(spark, out).collect()}


def test_upload_windows_drop_late_rows_whatever_the_batching(spark):
    rows = _manifest_rows()
    want = _expected(rows)
    assert sum(n for n, _ in want.values()) == 5
    for per_file in (1, 3, 8):
        out = tempfile.mkdtemp(prefix="windows-")
        U.upload_windows(_stage(spark, rows, per_file), os.path.join(out, "w"), os.path.join(out, "ckpt"))
        assert _windows(spark, os.path.join(out, "w")) == want


def test_upload_windows_order_the_uploads_of_one_day(spark):
    # Made-up uploads of one day, and one of the day before, listed out of order.
    hour = dt.timedelta(hours=1)
    first = _at(2025, 6, 5)
    rows = [
        ("f4", "S1", "B4", _at(2025, 1, 8), first + 2 * hour),  # after f3: late
        ("f3", "S1", "B3", _at(2025, 6, 1), first + hour),
        ("f2", "S1", "B2", _at(2025, 1, 7), first),  # before f3: kept
        ("f1", "S1", "B1", _at(2025, 1, 6), first - 24 * hour),
    ]
    want = _expected(rows)
    assert sum(n for n, _ in want.values()) == 3
    out = tempfile.mkdtemp(prefix="windows-")
    U.upload_windows(_stage(spark, rows, 4), os.path.join(out, "w"), os.path.join(out, "ckpt"))
    assert _windows(spark, os.path.join(out, "w")) == want


def test_upload_windows_restart_gives_same_result(spark):
    rows = _manifest_rows()
    out = tempfile.mkdtemp(prefix="windows-")
    stream = _stage(spark, rows, 2)
    U.upload_windows(stream, os.path.join(out, "w"), os.path.join(out, "ckpt"))
    first = _windows(spark, os.path.join(out, "w"))
    # A second start on the same checkpoint finds no new input and changes nothing.
    U.upload_windows(stream, os.path.join(out, "w"), os.path.join(out, "ckpt"))
    assert _windows(spark, os.path.join(out, "w")) == first == _expected(rows)


def test_upload_without_carriers_replaces_the_earlier_one(spark):
    """Three made-up uploads of one sample: a carrier, none, and the carrier again."""
    head = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tB1"]
    record = "chr1\t100\t.\tA\tG\t50\tPASS\t.\tGT:AD:DP\t{}"
    calls = {"a": "0/1:10,10:20", "b": "0/0:20,0:20", "c": "0/1:10,10:20"}
    lines = [(f, i + 1, v) for f, call in calls.items() for i, v in enumerate([*head, record.format(call)])]
    lines = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    rows = [(f, "S1", "B1", _at(2025, 1, 1), _at(2025, 1, d)) for d, f in enumerate(calls, 2)]
    schema = "chromosome string, original_canonical boolean, start bigint, consequence array<string>"
    schema += "".join(f", {c} string" for c in ("reference", "alternate", "vep_impact", "symbol", "ensembl_gene_id", "refseq_mrna_id", "hgvsc", "hgvsp"))
    consequences = spark.createDataFrame([("1", True, 100, [], *[None] * 8)], schema)
    state = tempfile.mkdtemp(prefix="counts-")
    U.stream_carrier_counts(_stage(spark, rows, 1), lines, consequences, state, tempfile.mkdtemp(prefix="ckpt-"))
    assert [tuple(r) for r in U.latest_counts(spark, state).select("start", "n_carriers").collect()] == [(100, 1)]


def test_samples_are_stored_in_one_file_each(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "concat('B', id % 3) AS sample")
    U._replace_samples(rows, str(tmp_path / "t"))
    assert [len(list(p.glob("part-*"))) for p in (tmp_path / "t").glob("sample=*")] == [1, 1, 1]
