"""Test chunked encoding and peak memory use on long synthetic texts without whitespace."""

import base64
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortgauge.llm import imatch, language, random_indexing, toxicity
from cohortgauge.llm import vocabularies as tokenizer_files
from cohortgauge.llm.word_encoder import WordEncoder


def base_64(n_bytes: int) -> str:
    return base64.b64encode(random.Random(0).randbytes(n_bytes * 3 // 4)).decode()


def chinese(n_bytes: int) -> str:
    return "".join(
        random.Random(0).choices("漢字文続我们的是在有人这中大，。", k=n_bytes // 3)
    )


def jumble(n_bytes: int) -> str:
    parts = [*"aZ19'İ!.é\u0301\u0958漢\u3000 \n", "'s", "ll", "<|endoftext|>", "  "]
    return "".join(random.Random(0).choices(parts, k=n_bytes // 2))


@pytest.mark.parametrize("make", [base_64, chinese, jumble])
@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_encoding_matches_full_text_token_ids(
    vocabularies, monkeypatch, name, make
):
    monkeypatch.setattr(tokenizer_files, "STRETCH_CHARACTERS", 100)
    path = str(vocabularies / name)
    text = make(60_000)
    if name.endswith(".json"):
        vocabulary = tokenizer_files.JsonVocabulary(path, special_tokens=True)
        expected_ids = (
            Tokenizer.from_file(path).encode(f" {text}", add_special_tokens=False).ids
        )
    else:
        vocabulary = tokenizer_files.SentencePieceVocabulary(path)
        expected_ids = SentencePieceProcessor(model_file=path).encode(text)
    assert max(map(len, vocabulary._stretches(text))) < 2000
    assert list(vocabulary.encode(f" {text}")) == expected_ids
    ids, _ = WordEncoder(vocabulary, "<u4").encode(pa.array([f" {text}".encode()]))
    assert ids.tolist() == expected_ids


@pytest.mark.parametrize("make", [base_64, chinese])
def test_feature_extraction_peak_memory_is_bounded_on_8_mib_text(make):
    text = make(2**23).encode()
    vectors = random_indexing.WordVectors(np.zeros((2**16, 32), np.float32))
    for extractor in (
        toxicity.SUBWORDS.bag,
        language.SUBWORDS.bag,
        imatch._hash_terms,
        vectors.pooled,
    ):
        tracemalloc.start()
        extractor(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < 16 * len(text)
