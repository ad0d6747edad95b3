import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Makes a table of documents; the extra columns bear names that the operators use themselves."""

    def make(rows: list[tuple]):
        wide = [(i, t, "x", 1, 0.5, "y", 2) for i, t in rows]
        return spark.createDataFrame(wide, "doc_id long, text string, digest string, fingerprint int, score double, `a.b` string, row int").repartition(3)

    return make
