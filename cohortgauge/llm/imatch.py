"""I-Match fingerprints, which ignore word order and very common or very rare words.

The lexicon contains the terms within an inverse document frequency (IDF) range (Chowdhury et al.,
2002). A signature is the hash of a text's sorted distinct terms within one subset of the lexicon.
An edit that changes one signature often leaves that of another random subset unchanged
(Kołcz et al., 2004). The subsets here range from the full lexicon to a small fraction of it,
so the fraction of matching signatures decreases gradually as two texts diverge. A few additional
subsets are sampled from all terms, regardless of IDF, so that texts with no lexicon terms do not
all get the same fingerprint.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lower,
    monotonically_increasing_id,
    sha2,
    sort_array,
    transform,
    try_divide,
    when,
    zip_with,
)

from cohortgauge.llm import characters
from cohortgauge.llm.characters import CharClass
from cohortgauge.llm.rows import get_temp_column_names
from cohortgauge.llm.tasks import (
    CachedBroadcast,
    each,
    apply_text_udf,
    split_passages,
    utf8,
)
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged

# Sampling fractions for the lexicon subsets: 1, then seven each of 1/2, 1/4, ... 1/512.
SUBSET_SHARES = (1.0, *(0.5**exponent for exponent in range(1, 10) for _ in range(7)))
# Sampling fractions for the additional subsets, which are drawn from all terms.
OPEN_SHARES = (1.0, 1 / 2, 1 / 2, 1 / 4, 1 / 4, 1 / 8, 1 / 8, 1 / 16)

_TERM_CHAR_CLASSES = CharClass.LETTER | CharClass.MARK | CharClass.DIGIT
_EMPTY_SIGNATURE = 0
_ROWS_PER_BATCH = 128


class Lexicon:
    """The terms of a corpus with ``min_idf <= ln(documents / documents with the term) <= max_idf``.

    Terms are lowercased runs of letters and digits, identified by a 64-bit hash. Every row counts
    as a document, even if it is null, empty or a duplicate. The default IDF range covers document
    frequencies from 1 in 10,000 to 1 in 10, regardless of corpus size. A lexicon of up to
    ``broadcast_terms`` terms is broadcast; a larger one is joined, with the same results.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        min_idf: float = log(10),
        max_idf: float = log(10_000),
        broadcast_terms: int = 2**22,
    ):
        occurrences = docs.select(
            explode(apply_text_udf(_hash_terms, text, "array<long>")).alias("term")
        )
        idf = F.log(docs.count() / col("count"))
        lexicon_df = (
            occurrences.groupBy("term").count().where(idf.between(min_idf, max_idf))
        )
        self.terms = staged(lexicon_df.select("term"))
        self.shared = None
        if self.terms.count() <= broadcast_terms:
            hashes = self.terms.toArrow()["term"].to_numpy()
            self.shared = CachedBroadcast(docs.sparkSession, pd.Index(hashes))


def fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    text: str = "text",
    output: str = "fingerprint",
    subset_shares: tuple[float, ...] = SUBSET_SHARES,
    open_shares: tuple[float, ...] = OPEN_SHARES,
) -> DataFrame:
    """Add a fingerprint of each full text: one long per subset, or 0 if it has no terms in it.

    The lexicon subsets come first, followed by the subsets of all terms. Null and empty texts get
    all zeros, and identical texts get identical fingerprints. An existing ``output`` column is
    overwritten, and empty input returns an empty result. Set ``output`` to the text column to
    avoid shuffling any text.
    """
    df = docs.withColumn(output, col(text))
    return _fingerprint_columns(
        df, [output], lexicon, _SubsetRules(subset_shares, open_shares)
    )


def compare_fingerprints(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version and with an unrelated ``neighbour``.

    For each ``doc_id``, returns the text's ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` in hex, and the similarity scores ``near_edited`` and ``near_next``.
    """
    text_cols = ["text", "edited", "neighbour"]
    metadata_cols = alias_columns(
        n_chars=char_length("text").cast("long"), edited_sha256=sha2("edited", 256)
    )
    input_df = df.select("doc_id", *metadata_cols, *text_cols)
    fingerprints = _fingerprint_columns(
        input_df, text_cols, lexicon, _SubsetRules(SUBSET_SHARES, OPEN_SHARES)
    )
    result_cols = alias_columns(
        fingerprint=fingerprint_to_hex("text"),
        edited_fingerprint=fingerprint_to_hex("edited"),
        near_edited=fingerprint_similarity("text", "edited"),
        near_next=fingerprint_similarity("text", "neighbour"),
    )
    return fingerprints.select("*", *result_cols).drop(*text_cols)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures over the subsets where either text has a term.

    The result is 1 for identical fingerprints, even those of empty texts, and null if either is null.
    """
    comparisons = array_compact(
        zip_with(
            left,
            right,
            lambda a, b: when(
                (a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), a == b
            ),
        )
    )
    n_compared = array_size(comparisons)
    n_equal = array_size(array_remove(comparisons, False))
    return when(n_compared == 0, 1.0).otherwise(try_divide(n_equal, n_compared))


def fingerprint_to_hex(signatures: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated hex signatures."""
    return lower(array_join(transform(signatures, lambda value: F.hex(value)), "-"))


class _SubsetRules:
    """Hash-based sampling rules that assign terms to subsets.

    A term is in a subset if its hash times the subset's multiplier, modulo 2**32, is at most the
    subset's threshold.
    """

    def __init__(self, subset_shares: Sequence[float], open_shares: Sequence[float]):
        shares = [*subset_shares, *open_shares]
        seeds = characters.scrambled(np.arange(len(shares), dtype=np.uint64))
        thresholds = np.array([round(share * 2**32) - 1 for share in shares], np.uint32)
        rules = list(zip(seeds.astype(np.uint32) | 1, thresholds))
        self._of_lexicon = rules[: len(subset_shares)]
        self._of_all = rules[len(subset_shares) :]

    def sign(self, term_arrays: list[np.ndarray], lexicon: pd.Index) -> np.ndarray:
        """Compute one row of signatures per text, given each text's sorted term hashes."""
        terms = np.concatenate(term_arrays)
        offsets = np.cumsum([0, *map(len, term_arrays)])
        matched_indices = np.flatnonzero(lexicon.get_indexer(terms) >= 0)
        signatures = [
            *_compute_signatures(
                terms[matched_indices],
                matched_indices.searchsorted(offsets),
                self._of_lexicon,
            ),
            *_compute_signatures(terms, offsets, self._of_all),
        ]
        return np.array(signatures, np.uint64).view(np.int64).T.copy()


def _fingerprint_columns(
    df: DataFrame, text_cols: list[str], lexicon: Lexicon, rules: _SubsetRules
) -> DataFrame:
    """Replace each column in ``text_cols`` with its fingerprint."""
    row_id_col, matches_col, signatures_col = get_temp_column_names(
        df, "row", "found", "signed"
    )
    broadcast_lexicon = lexicon.shared
    arrow_type = pa.list_(pa.list_(pa.int64()))

    @arrow_udf("array<array<long>>")
    def fingerprint_texts(*columns: pa.Array) -> pa.Array:
        results = []
        for batch in batched(zip(*map(each, columns)), _ROWS_PER_BATCH):
            # Deduplicate first, since a text often reappears in another column of the next row.
            texts = list(set(chain(*batch)))
            signatures_by_text = dict(
                zip(
                    texts,
                    rules.sign(list(map(_hash_terms, texts)), broadcast_lexicon.value),
                )
            )
            results += ([signatures_by_text[text] for text in row] for row in batch)
        return pa.array(results, arrow_type)

    @arrow_udf("array<array<long>>")
    def fingerprint_terms(*columns: pa.Array) -> pa.Array:
        results = []
        for batch in batched(zip(*columns), _ROWS_PER_BATCH):
            term_arrays = [
                cell.values.to_numpy() for _, *cells in batch for cell in cells
            ]
            batch_lexicon = pd.Index(
                np.concatenate([cell.values for cell, *_ in batch])
            ).unique()
            results += map(
                list, np.split(rules.sign(term_arrays, batch_lexicon), len(batch))
            )
        return pa.array(results, arrow_type)

    if broadcast_lexicon:
        df = df.withColumn(signatures_col, fingerprint_texts(*map(utf8, text_cols)))
    else:
        term_cols = {
            name: apply_text_udf(_hash_terms, name, "array<long>") for name in text_cols
        }
        df = staged(
            df.withColumns(term_cols).withColumn(
                row_id_col, monotonically_increasing_id()
            )
        )
        occurrences = df.select(
            row_id_col, explode(array_distinct(concat(*text_cols))).alias("term")
        )
        matches = lookup_join(occurrences, lexicon.terms, ["term"], "semi")
        matches_by_row = matches.groupBy(row_id_col).agg(
            sort_array(collect_list("term")).alias(matches_col)
        )
        signatures = fingerprint_terms(coalesce(matches_col, array()), *text_cols)
        df = df.join(matches_by_row, row_id_col, "left").withColumn(
            signatures_col, signatures
        )
    fingerprint_cols = {
        name: col(signatures_col)[index] for index, name in enumerate(text_cols)
    }
    return df.withColumns(fingerprint_cols).drop(
        row_id_col, matches_col, signatures_col
    )


def _hash_terms(text: bytes) -> np.ndarray:
    """Return the sorted hashes of a text's distinct terms."""
    passage_hashes = []
    for passage in split_passages(text):
        code_points = characters.to_code_points(passage)
        is_term_char = (
            characters.classify_chars(code_points) & _TERM_CHAR_CLASSES.value
        ) != 0
        passage_hashes.append(
            characters.hash_words(characters.lower(code_points), is_term_char)
        )
    terms = np.sort(np.concatenate(passage_hashes).view(np.int64))
    return np.append(terms[:1], terms[1:][terms[1:] != terms[:-1]])


def _compute_signatures(
    terms: np.ndarray, offsets: np.ndarray, rules: list[tuple]
) -> Iterator[list[int]]:
    """Yield all texts' signatures for each subset. Consecutive ``offsets`` delimit a text's terms."""
    truncated_hashes = terms.astype(np.uint32)
    for multiplier, threshold in rules:
        sampled_indices = np.flatnonzero(truncated_hashes * multiplier <= threshold)
        term_bytes = terms[sampled_indices].astype("<i8", copy=False).tobytes()
        spans = pairwise(
            (terms.itemsize * sampled_indices.searchsorted(offsets)).tolist()
        )
        yield [
            xxhash.xxh64_intdigest(term_bytes[a:b]) if a < b else _EMPTY_SIGNATURE
            for a, b in spans
        ]
