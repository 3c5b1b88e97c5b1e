import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"
