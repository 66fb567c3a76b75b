import os

import pytest


@pytest.fixture(scope="session")
def data():
    """Folder holding the table folders sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]
