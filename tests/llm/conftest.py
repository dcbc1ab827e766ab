import pytest

from tests.support.dataset import sample_folder


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(sample_folder("sf0.01"))
