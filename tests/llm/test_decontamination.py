import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starlift.llm import queries, queries_sql
from starlift.llm.decontamination import (
    OverlapConfig,
    find_benchmark_hits,
    drop_contaminated,
)
from starlift.session import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    make_corpus,
    generate_prose,
)
from tests.support import assert_matches_sql, collect_rows


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_hits(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids - {None})
        )


def make_benchmark(spark, items):
    df = create_local_df(spark, items, "item_id bigint, text string")
    return df.withColumns({"doc_id": F.lit(1), "phrase": F.lit("own")})


def collect_hits(docs_df, benchmark_df, config):
    return Counter(
        (
            doc_id,
            n_words,
            tuple(pos for span in spans for pos in range(*span)),
            tuple(item_ids),
        )
        for doc_id, n_words, spans, item_ids in find_benchmark_hits(
            docs_df, benchmark_df, config
        ).collect()
    )


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_hits_match_brute_force_on_small_vocabulary(spark, either_join, shingle_words):
    rng = random.Random(shingle_words)

    def generate_text(length):
        return "".join(rng.choice(["a ", "B-", "b\n", "é, "]) for _ in range(length))

    rows = [(i, generate_text(i % 40)) for i in range(120)]
    items = [
        (i, generate_text(length))
        for i, length in enumerate([3, 4, 6, 7, 7, 9, 20, 30])
    ]
    hits = collect_hits(
        make_corpus(spark, rows),
        make_benchmark(spark, items),
        OverlapConfig(7, shingle_words),
    )
    assert hits == Counter(brute_force_hits(rows, items, 7))


def test_hash_collisions_do_not_cause_false_positives(spark):
    word, colliding_word = ("beginning" + middle + "endending" for middle in "xy")
    docs_df = make_corpus(spark, [(1, word), (2, colliding_word)])
    hits = collect_hits(docs_df, make_benchmark(spark, [(9, word)]), OverlapConfig())
    assert hits == Counter([(1, 1, (0,), (9,)), (2, 1, (), ())])


def test_lower_containment_threshold_tolerates_one_edit_at_any_position(spark):
    words = list("abcdefghij")

    def replace_words(*positions):
        return " ".join(
            "x" if pos in positions else word for pos, word in enumerate(words)
        )

    docs_df = make_corpus(
        spark,
        [(pos, replace_words(pos)) for pos in range(10)] + [(10, replace_words(2, 7))],
    )
    clean_df = drop_contaminated(
        docs_df,
        make_benchmark(spark, [(1, replace_words())]),
        OverlapConfig(10, 2, 0.75),
    )
    assert [row.doc_id for row in clean_df.collect()] == [10]


EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (None, "GRößE"),
    (3, generate_prose(1, 120)[100:300]),
    (3, generate_prose(1, 120)[100:300]),
    (10, generate_prose(1, 120)[200:400].upper().replace("SS", "ß").replace("É", "é")),
    (4, generate_prose(3, 120)[:150]),
    (5, generate_prose(4, 120)[-150:]),
    (6, LONG_TEXT[-200:]),
]


@pytest.mark.parametrize(
    ("rows", "items"),
    [(EDGE_CASE_ROWS, EDGE_CASE_ITEMS), (EDGE_CASE_ROWS, []), ([], EDGE_CASE_ITEMS)],
    ids=["odd", "no items", "no documents"],
)
def test_handles_edge_cases(spark, rows, items):
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    benchmark_df = make_benchmark(spark, items)
    expected = list(brute_force_hits(rows, items, 10))
    assert collect_hits(docs_df, benchmark_df, OverlapConfig()) == Counter(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    clean_rows = [
        row
        for row, (_, _, hit_positions, _) in zip(rows, expected, strict=True)
        if not hit_positions
    ]
    assert collect_rows(clean_df, "doc_id", "text") == Counter(clean_rows)


def test_query_matches_reference_sql(spark, larger_tables):
    result_df = queries.benchmark_contamination(spark, larger_tables)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP, larger_tables)
    assert result_df.where("contaminated").count() > 0
