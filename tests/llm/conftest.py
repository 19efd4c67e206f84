import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the directory containing the public tokenizer vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to the sample dataset (scale factor 0.01)."""
    return str(data_dir / "sf0.01")
