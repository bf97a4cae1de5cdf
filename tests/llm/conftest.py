import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs."""

    def make(rows, *more):
        names = ["doc_id bigint", "text string", *more]
        return spark.createDataFrame([tuple(r) for r in rows], ", ".join(names)).repartition(3)

    return make
