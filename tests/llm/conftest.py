import os

import pytest
from tokenizers import Tokenizer

from stillwatch.llm.plans import TOKENIZER_FILE, load_default_vocabulary


@pytest.fixture(scope="session")
def corpus():
    """Data directory with a thousand documents, plus pages, labels and conversations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
