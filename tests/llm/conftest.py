import os
import random

import pytest


@pytest.fixture
def generator() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
