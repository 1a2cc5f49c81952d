import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from logweir.llm.bpe import load_codec
from logweir.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def codecs():
    """Map each tokenizer file name to its logweir codec and the reference tokenizer from ``tokenizers``."""
    return {
        name: (
            load_codec(name),
            Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name))),
        )
        for name in (WORD_TOKENIZER, BYTE_TOKENIZER)
    }
