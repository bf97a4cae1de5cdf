"""The topic keyed by pin, and batches that readers see once or not at all."""

import json
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from feedlake.functions.codec import decode_messages
from feedlake.plans import topic
from feedlake.schema import PIN_FIELDS
from feedlake.sources.topic import publish_once, read_published


def test_records_of_a_pin_are_together_and_in_order(spark, sf001, odd, out_dir):
    for data in (sf001, odd):
        expected = decode_messages(topic.unique_messages(spark, data), ("partition", "offset", "timestamp")).where("unique_id is not null").collect()
        rows = topic.topic_rekey_by_pin(spark, data, out_dir).collect()
        source = {(r.partition, r.offset, r.element): r for r in expected}
        assert len(rows) == len(source) == len({(r.source_partition, r.source_offset, r.element) for r in rows})
        places, pins = defaultdict(list), defaultdict(list)
        for r in rows:
            record = source[r.source_partition, r.source_offset, r.element]
            assert r.key == record.unique_id and r.timestamp == record.timestamp and r.value.isascii()
            assert json.loads(r.value) == {name: record[name] for name in PIN_FIELDS}
            places[r.partition].append(r.offset)
            pins[r.key].append((r.partition, r.timestamp, r.source_partition, r.source_offset, r.element, r.offset))
        assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values()) and set(places) <= {0, 1, 2}
        for found in pins.values():
            assert len({f[0] for f in found}) == 1 and [f[-1] for f in sorted(found)] == sorted(f[-1] for f in found)


def test_batches_count_once_they_are_complete(spark, out_dir):
    rows = lambda a, b: spark.range(a, b).select(F.col("id").alias("n"))
    read = lambda: sorted(r.n for r in read_published(spark, out_dir, rows(0, 0).schema).collect())
    assert read() == []
    publish_once(rows(0, 5), out_dir, 1)
    publish_once(rows(5, 8), out_dir, 2)
    # The second batch stopped half-way: some files are there, but not the mark of a complete batch.
    next(Path(out_dir).glob("batch-*2/_SUCCESS")).unlink()
    assert read() == list(range(5))
    for _ in range(2):
        publish_once(rows(5, 8), out_dir, 2)
        assert read() == list(range(8))
