import pytest


def rows_of(df, key=0):
    return {r[key]: r for r in df.collect()}


@pytest.fixture()
def docs(spark):
    """A builder of small document tables; texts in these tests are made up."""

    def build(texts, first_id=0):
        return spark.createDataFrame([(first_id + i, t) for i, t in enumerate(texts)], "doc_id long, text string")

    return build
