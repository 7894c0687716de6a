import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
