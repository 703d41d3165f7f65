"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlift.llm.queries import TOKENIZER_FILE
from starlift.session import create_local_df
from tests.support import read_table_rows

# The operators' output and intermediate column names, plus two names that need quoting.
CLASHING_NAMES = (
    "row row_key content weight size shard slot group payload length piece start end ids offset "
    "fingerprint count sha256 kept keep score label quality url root keeper stays spans matches "
    "n_words n_tokens n_bytes n_pii found candidates phrase digest anchor _salt _cell a.b c-d"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "an er in on th re nd ti ou la mé ßu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 8 + [", ", ". ", ".\n"]) for word in words)


LONG_TEXT = generate_prose(99, 400_000)

# Covers null IDs; null, empty, blank and very long texts; ties; a duplicate ID and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_prose(1, 120)),
    (4, generate_prose(1, 120)),
    (5, generate_prose(2, 120)),
    (5, generate_prose(3, 120)),
    (6, generate_prose(2, 120)),
    (None, generate_prose(2, 120)),
    (None, generate_prose(4, 120)),
    (None, None),
    (-7, "Größe \x00 𝒳 字"),
    (2**62, LONG_TEXT),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add null metadata columns, plus columns that test for name collisions and quoting bugs."""
    null_columns = {name: F.lit(None).cast("string") for name in ("lang", "source")}
    return docs_df.withColumns(
        null_columns | {name: F.lit(name) for name in CLASHING_NAMES}
    )


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    return [(row.doc_id, row.text) for row in read_table_rows(data_dir, "documents")]


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@cache
def library_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
