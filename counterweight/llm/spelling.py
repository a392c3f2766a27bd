"""Group spelling variants: find all word pairs at edit distance 1 and map rare variants to the common spelling.

Candidate pairs come from asymmetric signatures (Qin et al., "Efficient Exact Edit Similarity Query Processing with the
Asymmetric Signature Scheme", 2011). The shorter word is split into two disjoint chunks, and the other into positional
q-grams. A single edit changes at most one chunk and shifts the other by at most one position, so each chunk is joined
to the q-grams within that shift, and the edit distance is then verified.

Matching words that share a chunk must be one edit apart in the remainder, so oversized buckets are split recursively
by applying the same rule to that remainder. Buckets are never truncated, and are joined only once they are small.
"""

from functools import reduce

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs, literal
from counterweight.llm.batches import CLEAN_TEXT_EXPR
from counterweight.operators.relational import salted_join
from counterweight.sources.scratch import stage

WORD_PATTERN = "[A-Za-z\u00c0-\u00ff]+"
# Buckets with more words than this sharing a chunk or q-gram are split before the join.
MAX_BUCKET_WORDS = 64

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def explode_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a row of ``doc_id`` and ``word`` for each match of ``pattern`` in the full text, lowercasing only A-Z.

    Null and empty texts yield no words, and duplicate rows are kept. Other columns are ignored.
    """
    matches = docs.selectExpr(
        "doc_id",
        f"explode(regexp_extract_all({CLEAN_TEXT_EXPR}, {literal(pattern)}, 0)) AS run",
    )
    ascii_lower_expr = (
        f"translate(run, '{_UPPERCASE_LETTERS}', '{_UPPERCASE_LETTERS.lower()}')"
    )
    return matches.selectExpr(
        "doc_id",
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word",
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` and its count ``n``, requiring ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        occurrences.filter(f"length(word) >= {min_length:d}")
        .groupBy("word")
        .agg(*exprs("count(*) AS n"))
    )
    return counts.filter(f"n >= {min_count:d}")


def group_spellings(
    vocabulary: DataFrame, ratio: float = 2, bucket_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Given word counts, return one row per ``word`` with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent of the word's ``n_near`` neighbours at edit distance 1, with ties broken by code-point
    order. It is null unless that neighbour is at least ``ratio`` times as frequent as the word. ``root`` is the last
    word in the chain of forms. Words may have any length. Counts of duplicate words are summed, rows without a word or
    a positive count are dropped, other columns are ignored, and empty input returns an empty result.
    """
    if not ratio > 1:
        raise ValueError(
            f"ratio must be above 1, or words could be each other's form, not {ratio}"
        )
    valid_counts = vocabulary.select("word", "n").filter("word IS NOT NULL AND n > 0")
    words = stage(valid_counts.groupBy("word").agg(*exprs("bigint(sum(n)) AS n")))
    neighbours = find_single_edit_pairs(words, bucket_words).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, near, near_n)"
    )
    best_neighbour_expr = "min(struct(-near_n AS rank, near, near_n)) FILTER (WHERE near IS NOT NULL) AS best"
    forms = stage(
        words.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(*exprs("count(near) AS n_near", best_neighbour_expr))
        .selectExpr(
            "word",
            "n",
            "n_near",
            f"IF(best.near_n >= {ratio!r}BD * n, best, NULL) AS best",
        )
        .selectExpr("word", "best.near AS form", "n", "n_near", "best.near_n AS form_n")
    )
    return forms.join(_resolve_roots(forms).hint("merge"), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    words: DataFrame, bucket_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point, exactly once.

    ``words`` must have one row per ``word``, with its ``n``. The result has ``word``, ``n``, ``other`` and ``other_n``.
    """
    # Each row matches a word against chunked words of length ``size``, with the edit between ``low`` and ``high``.
    candidates = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    ).filter("size >= 0")
    pending = candidates.selectExpr("*", "0 AS low", "size AS high")
    pair_dfs = []
    while True:
        signatures = _generate_signatures(pending)
        oversized_buckets = stage(_find_oversized_buckets(signatures, bucket_words))
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, pair_dfs, _verified(signatures))
        flagged = stage(
            salted_join(signatures, oversized_buckets, ["bucket"], "word", "left")
        )
        pair_dfs.append(_verified(flagged.filter("is_split IS NULL")))
        pending = flagged.filter("is_split")


def _find_oversized_buckets(signed: DataFrame, bucket_words: int) -> DataFrame:
    """Find buckets with too many words on either side. ``is_split`` is false if one has no chunks, and so no pairs."""
    count_exprs = exprs(
        "count_if(size = length(word)) AS n_chunks",
        "count_if(size < length(word)) AS n_longer",
    )
    counts = signed.filter("high - low > 1").groupBy("bucket").agg(*count_exprs)
    oversized_buckets = counts.filter(
        f"greatest(n_chunks, n_longer) > {bucket_words:d}"
    )
    return oversized_buckets.selectExpr("bucket", "n_chunks > 0 AS is_split")


def _generate_signatures(candidates: DataFrame) -> DataFrame:
    """Split each remaining edit range into two chunks, and emit a row for each choice of unedited chunk.

    ``bucket`` hashes everything outside the edit range. In a word that is one code point longer, the suffix after the
    edit is shifted by one position; a q-gram at any other position cannot correspond to the chunk.
    """
    midpoint = "int((low + high) div 2)"
    halves = f"array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high))"
    edit_ranges = candidates.selectExpr(
        "word",
        "n",
        "size",
        f"inline(IF(high - low > 1, {halves}, array(struct(low, high))))",
    )
    suffix = "substring(word, high + length(word) - size + 1)"
    return edit_ranges.selectExpr(
        "*", f"xxhash64(size, low, high, left(word, low), {suffix}) AS bucket"
    )


def _verified(signed: DataFrame) -> DataFrame:
    """Join chunks to q-grams and verify the edit distance. Keep a pair only in the bucket with its first difference."""
    join_keys = ["bucket", "size", "low", "high"]
    chunks = signed.filter("size = length(word)").select(*join_keys, "word", "n")
    qgrams = signed.selectExpr(*join_keys, "word AS other", "n AS other_n")
    is_match = """CASE WHEN length(other) = size AND word >= other THEN false
        WHEN levenshtein(word, other, 1) != 1 THEN false
        ELSE high = size OR left(word, high) != left(other, high) END"""
    return (
        chunks.join(qgrams.hint("merge"), join_keys)
        .filter(is_match)
        .select("word", "n", "other", "other_n")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, skipping words that are already resolved."""
    links = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "false AS is_settled"
    )
    while not links.filter("NOT is_settled").isEmpty():
        next_links = links.toDF("root", "beyond", "ends_there")
        updated = salted_join(
            links.filter("NOT is_settled"), next_links, ["root"], "word", "left"
        )
        updated = updated.selectExpr(
            "word",
            "coalesce(beyond, root) AS root",
            "ends_there IS NOT false AS is_settled",
        )
        links = stage(updated.union(links.filter("is_settled")))
    return links.select("word", "root")
