"""Running jobs by name with settings for live systems."""

import pytest

from feedlake.__main__ import job_arguments, main
from feedlake.jobs import JOBS


def test_settings_become_arguments():
    assert job_arguments(JOBS["batch_clean_archive"], ["bucket=s3a://archive/a=b"]) == {"bucket": "s3a://archive/a=b"}
    kafka = ["kafka_options.kafka.bootstrap.servers=host:9092", "kafka_options.subscribe=pins.raw", "out_dir=/lake/pins"]
    assert job_arguments(JOBS["batch_clean_topic"], kafka) == {
        "kafka_options": {"kafka.bootstrap.servers": "host:9092", "subscribe": "pins.raw"},
        "out_dir": "/lake/pins",
    }
    assert job_arguments(JOBS["archive_pack_objects"], ["pack_bytes=1000"]) == {"pack_bytes": 1000}
    for wrong in ("bucket", "data_dir=x", "pail=x"):
        with pytest.raises(ValueError):
            job_arguments(JOBS["batch_clean_archive"], [wrong])


def test_job_reads_the_named_bucket(spark, sf001, tmp_path):
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "consumer1.json").write_text('{"index": 7, "follower_count": "3M"}')
    main(["batch_clean_archive", sf001, "--with", f"bucket={tmp_path}/bucket", "--out", f"{tmp_path}/out"])
    assert [(r["index"], r.follower_count) for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [(7, 3_000_000)]
