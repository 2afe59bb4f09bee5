"""Test the text of mixed spans against their synthetic source documents."""

import re
from collections import Counter

from cohortgauge.llm.mixed_texts import mix_texts
from cohortgauge.operators.frames import create_literal_df
from tests.failures import simulate_executor_loss
from tests.llm import made_up

WORD_SEPARATORS = [" ", "\n\n", " \t", "  "]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"\S+\s*", text or "", re.ASCII)


def collect_mixed_spans(spark, rows: list[tuple], weights: dict, **options) -> list:
    docs = made_up.with_colliding_columns(
        made_up.documents(spark, rows, ", source string")
    )
    weights_df = create_literal_df(spark, weights.items(), "source string, weight long")
    spans = mix_texts(
        docs.repartition(3), weights_df, block_tokens=16, shard_blocks=8, **options
    )
    simulate_executor_loss(spark)
    return sorted(spans.collect(), key=lambda span: (span.position, span.offset))


def test_epochs_preserve_words_and_positions_of_edge_case_rows(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 3)
    long_text = "".join(
        f"wörd{n}{WORD_SEPARATORS[n % len(WORD_SEPARATORS)]}" for n in range(30_000)
    )
    rows = [
        (1, f" \n{long_text}end", "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t", "books"),
    ]
    rows += [(5, "one id", "web"), (5, "two texts here", "web"), (5, "one id", "books")]
    rows += [
        (None, "no id", None),
        (None, "nor this one", None),
        *[(6, "a b c", "books")] * 9000,
    ]
    sizes = Counter(source for _, text, source in rows for _ in split_words(text))
    spans = collect_mixed_spans(
        spark, rows, sizes, budget=3 * sizes.total(), max_epochs=3
    )

    actual = Counter(
        (span.doc_id, span.source, position, word)
        for span in spans
        for position, word in enumerate(split_words(span.text), span.start)
    )
    per_epoch = Counter(
        (doc_id, source, position, word)
        for doc_id, text, source in rows
        for position, word in enumerate(split_words(text))
    )
    assert per_epoch + per_epoch <= actual <= per_epoch + per_epoch + per_epoch
    assert all(len(split_words(span.text)) == span.length for span in spans)


def test_shards_contain_full_blocks_in_proportion_to_weights(spark, configure):
    configure("spark.sql.shuffle.partitions", 3)
    rows = [
        (n, f"{source} " * (n + 20), source)
        for n in range(30)
        for source in ("web", "books")
    ]
    spans = collect_mixed_spans(spark, rows, {"web": 1, "books": 3}, budget=1280)
    word_counts = Counter(
        (span.shard, word) for span in spans for word in span.text.split()
    )
    assert word_counts == {
        (n, word): k for n in range(10) for word, k in [("web", 32), ("books", 96)]
    }


def test_empty_input_returns_no_spans(spark):
    assert collect_mixed_spans(spark, [], {"web": 1}) == []
