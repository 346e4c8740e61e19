import pytest
from tokenizers import Tokenizer

from claimbook.llm.encoder import resolve_tokenizer_path
from claimbook.llm.queries import TOKENIZER, read_documents
from tests.support import collect_tuples


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes a full text into reference token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(spark, sample_data):
    """Return the sample document texts, keyed by doc_id."""
    return dict(collect_tuples(read_documents(spark, sample_data), "doc_id", "text"))
