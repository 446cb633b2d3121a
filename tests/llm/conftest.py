from __future__ import annotations

import pytest

from birthroll.llm import jobs
from birthroll.llm.tokenizer import load_tokenizer


@pytest.fixture(scope="session")
def byte_tokenizer():
    return load_tokenizer(jobs.TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def piece_tokenizer():
    return load_tokenizer(jobs.COUNTING_TOKENIZER)
