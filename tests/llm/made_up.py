"""Synthetic texts for the tests. None of them comes from a real source."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.sources.scratch import staged

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion ly wh".split(),
    "de": "sch ein ung lich keit ver ge ä ü ß pf tz ach".split(),
    "fi": "kka ää ssa lla yy inen uu tta oi ja mä nen".split(),
}
COLLIDING_COLUMN_NAMES = [
    *"content digest salt key count label id term group identity bits slot size first".split(),
    *"_salt _slot _BITS _identity _digest _found _score _answer _part _place _rank a.b".split(),
]


def generate_text(seed: int, n_words: int = 80, language: str = "en") -> str:
    """Generate sentences and lines of synthetic words, with short words recurring most often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(n_words)
    )
    return "".join(words).strip().capitalize()


LONG_TEXT = generate_text(1, 90_000)
EDGE_CASE_TEXTS = [
    *(None, "", " ", " \t\r\n\x0b\x0c ", "one", "One two", "1234 !?", "a\x00b \x00"),
    *(
        "a  b\tc",
        "a b c",
        " a b c",
        "A B C",
        "a\u00a0b c",
        "It's they'll 'S 12345 x,y.z",
    ),
    *(
        "École e\u0301cole ΟΔΟΣ İ ß",
        "漢字だけの文。\u3000続き",
        "😀 👩\u200d👩\u200d👧 \U0010ffff",
    ),
    *(
        "a  <|endoftext|> b<|endoftext|>.",
        "x" * 3000,
        "end.\n\nNext\n line \n\x1c\x85 ",
    ),
    *(LONG_TEXT, LONG_TEXT + " and a last word", generate_text(2), generate_text(3)),
]
# One row per text, plus a duplicate row, duplicate texts with other ids, a reused id and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (100, generate_text(4)),
        (100, generate_text(4)),
        (-5, generate_text(2)),
        (101, LONG_TEXT),
        (4, generate_text(5)),
    ),
    *(
        (None, generate_text(3)),
        (None, generate_text(6)),
        (None, generate_text(6)),
        (None, generate_text(7)),
        (None, None),
    ),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame from (id, text, ...) rows, staged as three files."""
    df = create_literal_df(spark, rows, f"doc_id long, text string {extra_schema}")
    return staged(df.repartition(3))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``COLLIDING_COLUMN_NAMES``."""
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMN_NAMES})


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    """Assert that each column in ``COLLIDING_COLUMN_NAMES`` appears once and is unchanged."""
    columns = [f"`{name}`" for name in COLLIDING_COLUMN_NAMES]
    assert set(df.select(*columns).collect()) == {("mine",) * len(columns)}
