import pytest


@pytest.fixture(scope="session")
def sample(sample_root) -> str:
    """Return the sample directory with 1,000 documents, their labels, a benchmark and web pages."""
    return str(sample_root / "sf0.01")
