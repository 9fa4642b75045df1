import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("key", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Write made-up (doc_id, text[, lang, source]) rows as a table with a column that clashes with a helper name."""
    def make(rows):
        path = str(tmp_path_factory.mktemp("docs") / "t")
        full = [(*r, *(None,) * (4 - len(r)), "x") for r in rows]
        spark.createDataFrame(full, DOCUMENT).repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return make
