"""Test that streaming jobs send large rows to Python in small Arrow batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from netkiln.functions.images import unpack_pixels
from netkiln.runtime import create_small_df
from netkiln.sources.tables import TABLES
from netkiln.streaming import images
from netkiln.streaming.replay import read_landing_stream
from tests.odd_tables import timestamp_at, make_idx_images_file, make_idx_labels_file


def test_ingested_images_are_unpacked_in_small_batches(spark, tmp_path, monkeypatch):
    def check_batch_size(pixels: pa.Array) -> pa.Array:
        if len(pixels) > 256:
            raise MemoryError(f"{len(pixels)} images at once")
        return pixels

    check_batch_udf = F.arrow_udf(check_batch_size, "binary")
    monkeypatch.setattr(
        images,
        "unpack_pixels",
        lambda packed, scaled: unpack_pixels(check_batch_udf(packed), scaled),
    )
    payloads = {
        "images": make_idx_images_file(600),
        "labels": make_idx_labels_file([4] * 600),
    }
    idx_rows = [
        (1, kind, "train", "name", timestamp_at(0), payload)
        for kind, payload in payloads.items()
    ]
    create_small_df(spark, idx_rows, TABLES["idx_files"].schema).write.parquet(
        f"{tmp_path}/landing"
    )
    job = images.ingest_image_stream(
        read_landing_stream(spark, f"{tmp_path}/landing", "idx_files"), str(tmp_path)
    )
    job.catch_up()
    assert job.result().first().images == 600
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"
