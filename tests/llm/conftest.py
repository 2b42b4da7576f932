import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts; ids count from 0."""
    def build(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return build


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables given as (rows, columns) to a source folder and returns its path."""
    def write(**tables):
        for name, (rows, columns) in tables.items():
            spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
