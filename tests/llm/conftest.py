from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tripmart.llm import queries
from tripmart.llm.pieces import PieceVocabulary
from tripmart.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return queries.load_default_vocabulary(spark)


@pytest.fixture(scope="session")
def piece_vocabulary(spark, tokenizer_folder) -> PieceVocabulary:
    return PieceVocabulary.load(spark, tokenizer_folder / queries.PIECE_VOCABULARY_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_folder) -> Callable[[str | None], list[int]]:
    """Reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.VOCABULARY_FILE))
    eos_suffix = [queries.END_ID]
    return (
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
        + eos_suffix
    )
