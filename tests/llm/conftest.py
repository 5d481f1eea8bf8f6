import pytest
from tokenizers import Tokenizer

from civicmill.llm.tokenizing import default_tokenizer


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a text directly with the tokenizer and appends the EOS token ID (0)."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
