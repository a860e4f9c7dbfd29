import pytest

from tests.llm.support import edge_case_rows, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_conflicting_columns(documents(spark, edge_case_rows())).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(awkward):
    return awkward.filter("doc_id = -1000")


@pytest.fixture
def fixed_partitions(spark):
    """Disable adaptive query execution, which would coalesce small shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
