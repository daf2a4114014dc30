import pytest
from sentencepiece import SentencePieceProcessor

from tallymart.llm.pieces import load_model


@pytest.fixture(scope="session")
def piece_model():
    return load_model()


@pytest.fixture(scope="session")
def library(piece_model):
    return SentencePieceProcessor(model_proto=piece_model.serialized)
