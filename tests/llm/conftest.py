import pytest

from tests.comparing import connect
from tests.llm.corpus import make_corpus, make_edge_case_rows, with_colliding_columns


@pytest.fixture(scope="session")
def duck(ordinary_dir):
    return connect(ordinary_dir)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Return a Parquet-backed DataFrame of edge-case rows with colliding column names."""
    path = f"{tmp_path_factory.mktemp('odd')}/documents"
    with_colliding_columns(make_corpus(spark, make_edge_case_rows())).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def nothing(odd):
    """Return an empty DataFrame that the optimiser cannot prove is empty."""
    return odd.filter("doc_id = 0")
