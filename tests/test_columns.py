"""Column functions on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from genesieve.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize_contig(spark):
    cases = {
        "chr7": "7",
        "CHR7": "7",
        "Chr12": "12",
        "chrM": "M",
        "chrX": "X",
        "chrEBV": "",
        "chrUn_KI270302v1": "270302v1",
        "7": "7",
        "MT": "MT",
        "HLA-A": "HLA-A",
    }
    for raw, want in cases.items():
        assert one(spark, C.normalize_contig("v"), raw) == want, raw


def test_info_first_number(spark):
    f = C.info_first_number("v", "gnomad_3_1_1_AF")
    assert one(spark, f, "AC=1;gnomad_3_1_1_AF=1.22e-05;MQ=5") == 1.22e-05
    assert one(spark, f, "gnomad_3_1_1_AF=0.25") == 0.25
    assert one(spark, f, "gnomad_3_1_1_AF=7.50e-05,0.226") == 7.5e-05
    assert one(spark, f, "DB;gnomad_3_1_1_AF=.") is None
    assert one(spark, f, "AF=0.5;DB") is None
    assert one(spark, f, ".") is None
    assert one(spark, f, "gnomad_3_1_1_AF=NaN") is None
    # The first entry with the key wins, even when it is bare.
    assert one(spark, f, "gnomad_3_1_1_AF;gnomad_3_1_1_AF=0.3") is None
    assert one(spark, f, "gnomad_3_1_1_AF=0.1;gnomad_3_1_1_AF=0.3") == 0.1
    assert one(spark, f, "xgnomad_3_1_1_AF=0.1;gnomad_3_1_1_AF_popmax=0.2") is None


def test_decode_calls_and_depths(spark):
    assert one(spark, C.decode_calls("v"), "0/1") == [0, 1]
    assert one(spark, C.decode_calls("v"), "0|1") == [0, 1]
    assert one(spark, C.decode_calls("v"), "./.") == [-1, -1]
    assert one(spark, C.decode_calls("v"), "1") == [1]
    assert one(spark, C.decode_calls("v"), "1/2") == [1, 2]
    assert one(spark, C.decode_calls("v"), None) is None
    assert one(spark, C.decode_depths("v"), "10,5") == [10, 5]
    assert one(spark, C.decode_depths("v"), ".") is None
    assert one(spark, C.decode_depths("v"), "3,.") == [3, None]
    assert one(spark, C.decode_depth("v"), ".") is None
    assert one(spark, C.decode_depth("v"), "31") == 31


def test_decode_sample_follows_format(spark):
    df = spark.createDataFrame([("GT:DP:AD", "0/1:31:18,12"), ("GT:AD:DP", "1/1:0,30"), ("GT:AD", "./.")], "fmt string, s string")
    d = C.decode_sample("s", F.split("fmt", ":"))
    rows = df.select(d["calls"].alias("c"), d["alleleDepths"].alias("a"), d["depth"].alias("d")).collect()
    assert [tuple(r) for r in rows] == [([0, 1], [18, 12], 31), ([1, 1], [0, 30], None), ([-1, -1], None, None)]


def test_fraction_and_recall(spark):
    df = spark.createDataFrame(
        [([10, 10], [0, 1]), ([8, 2], [0, 1]), ([2, 8], [1, 1]), ([1, 9], [0, 1]), ([9, 1], [0, 1]),
         ([0, 0], [-1, -1]), (None, [0, 0]), ([5, None], [0, 1]), ([7, 93], [0, 1])],
        "ad array<int>, calls array<int>",
    )
    vaf = C.variant_allele_fraction("ad")
    out = df.select(vaf.alias("v"), C.adjusted_calls(vaf, F.col("calls"), 0.2).alias("a")).collect()
    assert [r["a"] for r in out] == [[0, 1], [0, 1], [0, 1], [1, 1], [0, 0], [-1, -1], [0, 0], [0, 1], [1, 1]]
    # 93 / 100 at aaf 0.07 is above 1 - 0.07 computed in binary floating point.
    r = df.select(C.adjusted_calls(vaf, F.col("calls"), 0.07).alias("a")).collect()[-1]["a"]
    assert r == [1, 1]


def test_recalled_carrier_matches_array_test(spark):
    rows = [([a, b], c) for a in (0, 1, 2, 5, 8) for b in (0, 1, 2, 5, 8) for c in ([0, 0], [0, 1], [-1, -1], [0])]
    rows += [(None, [0, 0]), (None, [0, 1]), (None, None), ([None, 3], [0, 0])]
    df = spark.createDataFrame(rows, "ad array<int>, calls array<int>")
    for aaf in (0.2, 0.07, 0.6):
        vaf = C.variant_allele_fraction("ad")
        got = df.select(
            C.is_carrier(C.adjusted_calls(vaf, F.col("calls"), aaf)).alias("a"),
            C.is_recalled_carrier(vaf, "calls", aaf).alias("b"),
        ).collect()
        assert all(r["a"] == r["b"] for r in got)


def test_damage_ratio(spark):
    f = C.damage_ratio("v")
    assert one(spark, f, "8_10") == 0.8
    assert one(spark, f, "0_0") is None
    assert one(spark, f, ".") is None
    assert one(spark, f, "3_") is None
    assert one(spark, f, None) is None
    assert one(spark, f, "_4") is None


def test_gene_symbol_cleaning(spark):
    f = C.clean_gene_symbol("v")
    assert one(spark, f, "\ufeffGENEA") == "GENEA"
    assert one(spark, f, "GENEB\u00a0") == "GENEB"
    assert one(spark, f, "GENEC \r") == "GENEC "
    assert one(spark, f, "abc") == "abc"


def test_sort_key_order(spark):
    names = ["1", "2", "9", "M", "10", "22", "X", "Y", "MT", "x"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    order = [r["c"] for r in df.orderBy(C.genomic_sort_key("c")).collect()]
    # Binary order of the keys: '2X' < '2Y' < '2x' < 'MT'.
    assert order == ["1", "2", "9", "M", "10", "22", "X", "Y", "x", "MT"]


def test_clinvar_labels(spark):
    df = spark.createDataFrame(
        [(["Pathogenic"],), (["Likely_pathogenic", "risk_factor"],), (["Pathogenic/Likely_pathogenic"],),
         (["pathogenic"],), (None,), (["Benign", None],)],
        "s array<string>",
    )
    assert [r["p"] for r in df.select(C.is_pathogenic("s").alias("p")).collect()] == [True, True, False, False, False, False]
    assert [r["b"] for r in df.select(C.is_benign("s").alias("b")).collect()] == [False, False, False, False, False, True]


def test_trimmed_keys_match_letter_by_letter_trimming(spark):
    import random

    rng = random.Random(7)
    allele = lambda: "".join(rng.choice("AACg") for _ in range(rng.randint(1, 6)))
    keys = [(rng.randrange(100), allele(), allele()) for _ in range(500)]
    keys += [(5, "A*T", "C*T"), (5, "AT", "<DEL>"), (5, "AT", None), (5, "", "A"), (5, "A" * 3000, "A" * 2999)]

    def trim(start, a, b):
        if not (a and b and (a + b).isalpha()):
            return start, a, b
        while min(len(a), len(b)) > 1 and a[-1] == b[-1]:
            a, b = a[:-1], b[:-1]
        while min(len(a), len(b)) > 1 and a[0] == b[0]:
            start, a, b = start + 1, a[1:], b[1:]
        return start, a, b

    df = spark.createDataFrame(keys, "start long, reference string, alternate string").coalesce(1)
    assert [tuple(r) for r in df.withColumns(C.trimmed_key("start", "reference", "alternate")).collect()] == [trim(*k) for k in keys]
