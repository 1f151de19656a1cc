import os

import pytest
from sentencepiece import SentencePieceProcessor

from matinee.llm import jobs
from tests.llm.corpus import (
    make_edge_case_documents,
    make_edge_case_embeddings,
    make_edge_case_labels,
    make_edge_case_pages,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("awkward corpus"),
        documents=make_edge_case_documents(),
        labels=make_edge_case_labels(),
        embeddings=make_edge_case_embeddings(),
        pages=make_edge_case_pages(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(params=["data_dir", "awkward_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)


@pytest.fixture(scope="session")
def processor(model_file):
    return SentencePieceProcessor(model_file=model_file)
