import pytest


@pytest.fixture
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")
