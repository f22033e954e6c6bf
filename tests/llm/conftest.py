import pytest

from loadbay.llm.tokens import BYTE_LEVEL_VOCAB_FILE, WORD_LEVEL_VOCAB_FILE, Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, get_vocabulary_path, write_corpus


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer(get_vocabulary_path(BYTE_LEVEL_VOCAB_FILE))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer(get_vocabulary_path(WORD_LEVEL_VOCAB_FILE))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
