import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from weir.functions.words import TDC_LAYOUT, array_to_columns, decode_words, decode_words_array, encode_word
from weir.operators import occupancy as occ

# Bytes in file order and the six fields they decode to.
VECTORS = [
    ("0000000000000000", (0, 0, 0, 0, 0, 0)),
    ("ffffffffffffffff", (3, 15, 511, -1, 4095, 31)),
    ("117781c40300c844", (1, 1, 100, 123456, 3000, 17)),
    ("0000000000000080", (2, 0, 0, 0, 0, 0)),
    ("0000000000000100", (0, 0, 0, -2147483648, 0, 0)),
    ("0000feffffff0000", (0, 0, 0, 2147483647, 0, 0)),
    ("117781c40300c844aabb", (1, 1, 100, 123456, 3000, 17)),
    ("ffffffffffffff", (0, 0, 0, 0, 0, 0)),
    ("", (0, 0, 0, 0, 0, 0)),
    (None, (0, 0, 0, 0, 0, 0)),
]


def test_decode_vectors(spark):
    rows = [(i, bytes.fromhex(h) if h is not None else None) for i, (h, _) in enumerate(VECTORS)]
    df = spark.createDataFrame(rows, "i int, event binary")
    got = {r[0]: tuple(r[1:]) for r in decode_words(df, keep=("i",)).collect()}
    for i, (_, want) in enumerate(VECTORS):
        assert got[i] == want, (VECTORS[i][0], got[i])


def test_malformed_modes(spark):
    df = spark.createDataFrame([(None,), (b"\x01\x02",), (bytes(8),)], "event binary")
    assert decode_words(df, on_malformed="drop").count() == 1
    nulls = decode_words(df, on_malformed="null").where(F.col("FPGA").isNull()).count()
    assert nulls == 2
    with pytest.raises(ValueError):
        decode_words(df, on_malformed="skip")


def test_encode_inverts_decode(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for _ in range(500):
        fields = {f.name: rnd.getrandbits(f.width) for f in TDC_LAYOUT}
        rows.append((encode_word(fields), fields))
    df = spark.createDataFrame([(b,) for b, _ in rows], "event binary")
    out = decode_words(df).collect()
    for (b, fields), r in zip(rows, out):
        orbit = fields["ORBIT_CNT"] - (1 << 32 if fields["ORBIT_CNT"] >= 1 << 31 else 0)
        assert tuple(r) == (fields["HEAD"], fields["FPGA"], fields["TDC_CHANNEL"], orbit,
                            fields["BX_COUNTER"], fields["TDC_MEANS"])


def test_array_to_columns(spark):
    df = spark.createDataFrame([(bytes.fromhex("117781c40300c844"),)], "event binary")
    arr = df.select(decode_words_array().alias("a"))
    row = array_to_columns(arr, "a", [f.name for f in TDC_LAYOUT]).first()
    assert tuple(row) == (1, 1, 100, 123456, 3000, 17)


def test_decode_has_no_python(spark, sf0001):
    plan = occ.fpga_occupancy(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_readout_queries_match_oracle(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    n = assert_same(occ.fpga_occupancy(spark, root), root, occ.FPGA_WORD_COUNTS_SQL)
    assert n >= 1
    assert_same(occ.channel_occupancy(spark, root), root, occ.CHANNEL_WORD_COUNTS_SQL)
    assert_same(occ.readout_decode(spark, root), root, occ.DECODED_READOUT_FIELDS_SQL)
    total = occ.fpga_occupancy(spark, root).agg(F.sum("count")).first()[0]
    assert total == spark.read.parquet(f"{root}/readout_words.parquet").count()


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_dead_channels_match_oracle(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    dead = assert_same(occ.dead_channels(spark, root), root, occ.DEAD_CHANNELS_SQL)
    live = occ.channel_occupancy(spark, root).count()
    assert dead > 0 and live > 0


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_delivery_checks_match_oracle(spark, data_dir, root_name):
    from weir.operators import delivery

    root = f"{data_dir}/{root_name}"
    checks = delivery.readout_delivery_checks(spark, root)
    assert_same(checks, root, delivery.READOUT_DELIVERY_CHECKS_SQL)
    assert checks.agg(F.sum("messages")).first()[0] == spark.read.parquet(f"{root}/readout_words.parquet").count()


def test_delivery_checks_small(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    rows = [("t", 0, 0, t0, b"a"), ("t", 0, 1, t0 + dt.timedelta(seconds=5), b"a"),
            ("t", 0, 2, t0 + dt.timedelta(seconds=2), None), ("t", 0, 3, t0, None),
            ("t", 1, 7, t0, b"a")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    from weir.operators.delivery import delivery_checks

    got = {r.partition: (r.messages, r.retries, r.late, r.max_lag_seconds) for r in delivery_checks(df).collect()}
    assert got == {0: (4, 1, 2, 3.0), 1: (1, 0, 0, None)}


def test_big_endian_words(spark):
    word = encode_word({"FPGA": 9, "TDC_CHANNEL": 300, "ORBIT_CNT": (1 << 32) - 5}, byte_order="big")
    df = spark.createDataFrame([(word,)], "event binary")
    row = decode_words(df, byte_order="big").first()
    assert (row.FPGA, row.TDC_CHANNEL, row.ORBIT_CNT) == (9, 300, -5)
    with pytest.raises(ValueError):
        decode_words(df, byte_order="middle")


def test_decode_matches_python_model_on_random_bytes(spark):
    import random

    rnd = random.Random(5)
    values = [None] + [bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 16))) for _ in range(800)]

    def model(v):
        if v is None or len(v) < 8:
            return (0, 0, 0, 0, 0, 0)
        w = int.from_bytes(v[:8], "little")
        orbit = (w >> 17) & 0xFFFFFFFF
        return ((w >> 62) & 3, (w >> 58) & 15, (w >> 49) & 511, orbit - (1 << 32) if orbit >> 31 else orbit,
                (w >> 5) & 4095, w & 31)

    df = spark.createDataFrame(list(enumerate(values)), "i int, event binary")
    got = {r[0]: tuple(r[1:]) for r in decode_words(df, keep=("i",)).collect()}
    assert all(got[i] == model(v) for i, v in enumerate(values))
