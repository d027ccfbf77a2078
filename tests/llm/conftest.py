import base64

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tapewire.llm.vocabulary import Vocabulary, get_tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def ranked_vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def listed_vocabulary() -> Vocabulary:
    return Vocabulary.from_tokenizer_file(get_tokenizer_path("byte_bpe_50k.json"))


def tiktoken_encoder(filename: str):
    lines = map(bytes.split, get_tokenizer_path(filename).read_bytes().splitlines())
    ranks = {base64.b64decode(line[0]): int(line[1]) for line in lines}
    encoding = tiktoken.Encoding(
        filename, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def tiktoken_ids():
    return tiktoken_encoder("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def tokenizers_ids():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
