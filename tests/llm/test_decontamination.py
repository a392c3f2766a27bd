"""Tests for containment search against a brute-force check of every document and benchmark item pair."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from counterweight.llm.decontamination import (
    ContainmentRule,
    ItemIndex,
    drop_contaminated,
    find_contamination,
    sketch_items,
)
from tests.llm.corpus import documents, generate_words, text, with_edge_case_rows

BENCHMARK_ITEMS = [
    (n, text(500 + n, size)) for n, size in enumerate((2, 3, 5, 9, 14, 24, 40, 64, 300))
]
CJK_QUESTION = "下列哪一种动物不属于哺乳动物？"
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (None, text(600, 20)),
    BENCHMARK_ITEMS[5],
    (22, "One"),
    (23, CJK_QUESTION),
    (24, "?!"),
]


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize(content):
    return re.findall(r"[一-鿿]|[^\W一-鿿]+", (content or "").casefold())


def shingle_set(words, width):
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force_matches(rows, items):
    matches = Counter()
    for doc_id, content in rows:
        doc_shingles = {
            width: shingle_set(tokenize(content), width) for width in range(1, 6)
        }
        for item_id, item_text in set(items):
            if item_words := tokenize(item_text):
                item_shingles = shingle_set(
                    item_words, width := min(len(item_words), 5)
                )
                if 5 * len(item_shingles & doc_shingles[width]) >= 4 * len(
                    item_shingles
                ):
                    matches[
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(item_shingles & doc_shingles[width]),
                    ] += 1
    return matches


@pytest.fixture(scope="module")
def rows():
    item_words = generate_words(507, 64)
    return with_edge_case_rows(
        [
            f"{text(1)} {text(600, 20)}",
            *(
                f"{text(n)} {item_text} {text(50 + n)}"
                for n, item_text in BENCHMARK_ITEMS
            ),
            f"{text(2, 60_000)} {BENCHMARK_ITEMS[3][1]}",
            "“" + ", ".join(generate_words(505, 24)).upper() + "”",
            *(f"{text(3)} {text(505, n_words)}" for n_words in (19, 20)),
            f"{' '.join(item_words[30:])} {text(4, 3000)} {' '.join(item_words[:30])}",
            f"第3题{CJK_QUESTION}答案是B",
        ]
    )


@pytest.mark.parametrize("index_bytes", [2**26, 10_000])
def test_matches_equal_brute_force(spark, rows, index_bytes):
    matches_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        index_bytes=index_bytes,
    )
    expected = brute_force_matches(rows, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    assert Counter(tuple(row[:4]) for row in matches_df.collect()) == expected
    assert (13, 5, 20, 16) in expected and not any(match[0] == 12 for match in expected)
    assert {0, 22, 23} <= {match[1] for match in expected}


def test_finds_items_at_threshold_in_every_partition():
    sizes = [9 + 5 * (n % 40) for n in range(600)]
    items = pa.record_batch(
        {
            "item_id": range(len(sizes)),
            "text": [text(*item) for item in enumerate(sizes)],
        }
    )
    index = ItemIndex(
        pa.Table.from_batches(sketch_items(items, ContainmentRule())), ContainmentRule()
    )
    prefixes = (text(n, size - (size - 4) // 5) for n, size in enumerate(sizes))
    texts = [
        f"{text(9000 + n, n % 70)} {prefix} {text(7000 + n)}"
        for n, prefix in enumerate(prefixes)
    ]
    assert len(index.partitions) == 6
    assert sorted(match[:2] for match in index.search(pa.array(texts))) == [
        (n, n) for n in range(600)
    ]
    assert not list(index.search(pa.array([""])))


def test_drops_only_contaminated_rows(spark, rows):
    docs_df = documents(spark, [*rows, (None, BENCHMARK_ITEMS[6][1])])
    contaminated_ids = {
        match[0] for match in brute_force_matches(rows, BENCHMARK_ITEMS)
    }
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        r for r in rows if r[0] not in contaminated_ids
    )
    assert find_contamination(docs_df, benchmark(spark, [])).count() == 0
