import os

import pytest
from tokenizers import Tokenizer

from tenorline.llm import tokenizing
from tests.llm.samples import DOCUMENTS_SCHEMA
from tests.support import table


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture
def no_documents(spark):
    return table(spark, [], DOCUMENTS_SCHEMA)
