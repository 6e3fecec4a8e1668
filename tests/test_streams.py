import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from weir.functions.words import encode_word
from weir.operators import occupancy as occ
from weir.streaming import jobs


def _topic_file(path, rows):
    """A Parquet file with the topic's columns; rows are (partition, offset, value)."""
    table = pa.table(
        {
            "key": pa.array([None] * len(rows), pa.binary()),
            "value": pa.array([r[2] for r in rows], pa.binary()),
            "topic": pa.array(["t"] * len(rows)),
            "partition": pa.array([r[0] for r in rows], pa.int32()),
            "offset": pa.array([r[1] for r in rows], pa.int64()),
            "timestamp": pa.array([0] * len(rows), pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * len(rows), pa.int32()),
        }
    )
    pq.write_table(table, path)


def _words(fpga_of, n, start):
    return [(0, start + i, encode_word({"FPGA": fpga_of(i), "TDC_CHANNEL": i % 512})) for i in range(n)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_occupancy_stream_equals_batch(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    stream = jobs.fpga_occupancy_stream(spark, root)
    assert rows_of(stream) == rows_of(occ.fpga_occupancy(spark, root))


def test_transfer_stream_matches_batch_parse(spark, sf001):
    from weir.functions.transfers import summarize_transfers
    from weir.operators.transfers import transfer_parse

    assert rows_of(jobs.transfer_summary_stream(spark, sf001, interval="1 second")) == rows_of(
        summarize_transfers(transfer_parse(spark, sf001))
    )


def test_batch_preview_keeps_at_most_n_rows_per_batch(spark, sf0001):
    out = jobs.stream_batch_preview(spark, sf0001, n=4)
    per = {(r.topic, r.batch_id): r.n for r in out.groupBy("topic", "batch_id").agg(F.count("*").alias("n")).collect()}
    assert per and all(v <= 4 for v in per.values())
    assert {t for t, _ in per} == {"dt-readout", "transfer-complete"}


def _record_files(tmp_path, sizes):
    d = tmp_path / "files"
    d.mkdir()
    data = {}
    for i, n in enumerate(sizes):
        payload = b"".join(encode_word({"FPGA": i, "BX_COUNTER": k % 4096, "ORBIT_CNT": k}) for k in range(n))
        (d / f"partition-{i:05d}.bin").write_bytes(payload)
        data[i] = payload
    return str(d), data


def test_stream_jobs_read_tables_stored_as_directories(spark, sf0001, tmp_path):
    root = tmp_path / "wh"
    spark.read.parquet(f"{sf0001}/readout_words.parquet").repartition(3).write.parquet(str(root / "readout_words.parquet"))
    assert rows_of(jobs.fpga_occupancy_stream(spark, str(root))) == rows_of(occ.fpga_occupancy(spark, sf0001))
