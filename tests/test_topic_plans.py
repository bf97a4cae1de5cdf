import pytest

from feedlake.plans import topic


@pytest.mark.parametrize("job", [topic.offset_gaps, topic.late_messages, topic.partition_lag])
def test_values_are_not_read(spark, sf001, capsys, job):
    job(spark, sf001).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema") and "offset" in line]
    assert scans and not any("value" in line for line in scans)


def test_throughput_shuffles_sizes_instead_of_values(spark, sf001, capsys):
    topic.messages_per_hour(spark, sf001).explain("formatted")
    exchange = capsys.readouterr().out.split("Exchange\nInput")[1:]
    assert exchange and not any("value#" in part.splitlines()[0] for part in exchange)
