"""Fixtures for the sample corpus and the public tokenizer vocabularies."""

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.bpe import Tokenizer
from ledgerlake.llm.lattice import load_vocabulary
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_folder, "documents")}


@pytest.fixture(scope="session")
def sample_labels(sample_folder):
    return {row["doc_id"]: row["quality"] for row in read_rows(sample_folder, "labels")}


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer(queries.tokenizer_file(queries.WORD_TOKENIZER))


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(queries.tokenizer_file(queries.PIECE_VOCABULARY))
