"""Test token alignment against a byte-level reference that tokenizes each text in full."""

import base64
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortgauge.llm import alignment, jobs
from cohortgauge.llm.alignment import align
from cohortgauge.llm.vocabularies import JsonVocabulary, SentencePieceVocabulary
from tests.failures import simulate_executor_loss
from tests.llm import made_up


class ReferenceAlignment:
    """Reference implementation that aligns each document by mapping every byte to its token."""

    def __init__(self, folder, texts: list[str | None]):
        self._a = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
        ranks = (folder / "byte_bpe_50k.tiktoken").read_bytes().split()
        self._a_bytes = dict(
            zip(map(int, ranks[1::2]), map(base64.b64decode, ranks[::2]))
        )
        self._aligned = {text: self._align(text) for text in set(texts)}
        self.counts = Counter(
            pair for text in texts for pair in set(self._aligned[text][2])
        )
        self.highest = Counter()
        for (a_id, _), count in self.counts.items():
            self.highest[a_id] = max(self.highest[a_id], count)

    def measures(self, text: str | None) -> tuple:
        a_ids, b_ids, links, groups = self._aligned[text]
        n_best = sum(self.counts[pair] == self.highest[pair[0]] for pair in links)
        count_sum = sum(self.counts[pair] for pair in links)
        return (
            len(a_ids),
            len(b_ids),
            len(groups),
            len(links),
            n_best,
            count_sum,
            ";".join(groups),
        )

    def _align(self, text: str | None) -> tuple:
        prefixed = f" {text or ''}"
        a_ids = self._a.encode(prefixed, add_special_tokens=False).ids
        b_ids = self._b.encode(text or "")
        token_bytes = [self._a_bytes[n] for n in a_ids], [
            self._piece_bytes(n) for n in b_ids
        ]
        if not text or any(
            b"".join(tokens) != prefixed.encode() for tokens in token_bytes
        ):
            return [], [], [], []
        byte_to_token = (
            [n for n, token in enumerate(tokens) for _ in token]
            for tokens in token_bytes
        )
        links = [link for link, _ in groupby(zip(*byte_to_token))]
        groups = []
        for i, j in links:
            if not groups or i not in groups[-1][0] and j not in groups[-1][1]:
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
        formatted_groups = [
            "|".join(",".join(side.values()) for side in group) for group in groups
        ]
        return a_ids, b_ids, [(a_ids[i], b_ids[j]) for i, j in links], formatted_groups

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        is_byte = self._b.is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )


def make_random_rows() -> list[tuple]:
    rng = random.Random(0)
    parts = [*" \n\r\t.,'!aZ1é́Σ  漢😀", "  ", " ", "s", "ll", "the", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    return list(enumerate([*texts, *texts[:100], *["one hot text"] * 1000, "a▁b", "▁"]))


@pytest.mark.parametrize(
    ("rows", "broadcast_pairs"),
    [
        (made_up.EDGE_CASE_ROWS, 2**21),
        (make_random_rows(), 50),
        ([(1, "ab"), (2, "")], 0),
        ([], 9),
    ],
    ids=["odd", "scrambled", "joined", "empty"],
)
def test_metrics_and_pairs_match_reference(
    spark, vocabularies, as_if_large, rows, broadcast_pairs
):
    result = align(
        made_up.with_colliding_columns(made_up.documents(spark, rows)),
        JsonVocabulary(vocabularies / "byte_bpe_50k.json", special_tokens=False),
        SentencePieceVocabulary(vocabularies / "piece_bpe_32k.model"),
        broadcast_pairs=broadcast_pairs,
    )
    simulate_executor_loss(spark)
    reference = ReferenceAlignment(vocabularies, [text for _, text in rows])
    expected = Counter((doc_id, *reference.measures(text)) for doc_id, text in rows)
    assert Counter(map(tuple, result.documents.collect())) == expected
    assert sorted(result.pairs.collect()) == sorted(
        (*pair, count, count == reference.highest[pair[0]])
        for pair, count in reference.counts.items()
    )


def test_long_text_path_matches_default_path(vocabularies, monkeypatch):
    aligner = alignment._Aligner(
        JsonVocabulary(vocabularies / "byte_bpe_50k.json", special_tokens=False),
        SentencePieceVocabulary(vocabularies / "piece_bpe_32k.model"),
    )
    texts = [f" {text}".encode() for _, text in make_random_rows()[:300] if text]
    batches = [
        texts,
        [b"".join(texts)],
        [b"", b" a"],
        [b" a", " a▁b".encode()],
        [b" \xff"],
    ]
    expected = [list(aligner.align(pa.array(batch))) for batch in batches]
    monkeypatch.setattr(alignment, "_LONG_TEXT_BYTES", 0)
    monkeypatch.setattr(alignment, "_TOKENS_AT_ONCE", 7)
    assert [list(aligner.align(pa.array(batch))) for batch in batches] == expected
    assert expected[1][0][0] > 1000


def test_alignment_job_hashes_only_non_empty_groups(
    spark, study_tables, vocabularies, tmp_path
):
    rows = (
        jobs.table(spark, study_tables, "documents").select("doc_id", "text").collect()
    )
    rows += [(-1, None), (-2, ""), (-3, "not ▁ reversible")]
    made_up.documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    reference = ReferenceAlignment(vocabularies, [text for _, text in rows])
    expected = []
    for doc_id, text in rows:
        *metrics, groups = reference.measures(text)
        expected.append(
            (doc_id, *metrics, groups and sha256(groups.encode()).hexdigest())
        )
    assert sorted(jobs.token_alignment(spark, str(tmp_path)).collect()) == sorted(
        expected
    )
