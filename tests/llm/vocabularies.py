"""Reference full-text tokenization using only the tokenizers library, for validating the operators."""

from functools import cache

import numpy as np
from tokenizers import Tokenizer

from skyledger.llm.tokenizing import resolve_tokenizer_path

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.json"


@cache
def plain_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, texts, end_id):
    encodings = plain_tokenizer(name).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
