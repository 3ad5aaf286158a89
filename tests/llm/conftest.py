"""Tokenizer fixture shared by the LLM tests."""

import pytest

from tillwork.llm.tokenizer import ByteBpe


@pytest.fixture(scope="session")
def tokenizer():
    return ByteBpe.load()
