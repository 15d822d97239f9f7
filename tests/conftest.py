import os

import pytest

from matchlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="matchlens-tests")
    # Tests build inputs from local rows; folding long chains of map rules into those rows at
    # planning time is what Parquet-sourced documents never go through, so keep the plans alike.
    session.conf.set(
        "spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
