"""Information-theoretic sanitisation: redact personal data and the terms from which it could be inferred.

The disclosure risk of a term t for a protected entity c is PMI(c; t) / IC(c): the fraction of the information content
of c, -log p(c), revealed by observing t. It is 1 when t only occurs near c. Probabilities are estimated over the
whole corpus, counting each term once per document. Based on Sánchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization", 2016. Implemented entirely with SQL functions, joins and aggregations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from counterweight.functions.sql import bind, exprs, literal
from counterweight.llm.batches import CLEAN_TEXT_EXPR
from counterweight.llm.identifiers import BASE_DETECTORS, Detector
from counterweight.llm.spans import find_all, reach, replace_spans, with_context
from counterweight.llm.tables import is_broadcastable, stage_lookup_table, stage_narrow
from counterweight.sources.scratch import stage, stage_with_metrics

REDACTION_MARKER = "[REMOVED]"

_TERM_CHAR = r"[\p{L}\p{N}\p{M}]"
_TERM_PATTERN = f"{_TERM_CHAR}++"
# Settings for the common-term list: maximum size, maximum term length, and approximate number of documents sampled.
_COMMON_TERMS = 200_000
_COMMON_LENGTH = 24
_COMMON_SAMPLE = 1_000_000


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for which entities to protect and how strictly.

    Attributes:
        detectors: Identifier detectors. Their matches are redacted, and each distinct value is a protected entity.
        max_disclosure: Terms above this threshold are generalised, or removed if the generalisation also exceeds it.
        min_texts: Minimum number of distinct texts in which a term must co-occur with an entity; once may be chance.
        context_chars: Co-occurrence window size. It also keeps a document's pair count linear in its entity count.
        protect_groups: Whether shared parts of identifiers, such as an email domain, are also protected entities.
    """

    detectors: tuple[Detector, ...] = BASE_DETECTORS
    max_disclosure: float = 0.9
    min_texts: int = 2
    context_chars: int = 100
    protect_groups: bool = False


def _extract_terms(text: str) -> str:
    """Build SQL for an array of lowercase terms. Tokenize first, as lowercasing can turn a non-letter into a letter."""
    return f"transform(regexp_extract_all({text}, {literal(_TERM_PATTERN)}, 0), written -> lower(written))"


def _detect_identifiers(
    policy: SanitisationPolicy, fields: str, context_chars: int | None = None
) -> str:
    """Build SQL for an array with one struct of ``fields`` per valid match (``hit``) in ``text``."""
    detector_exprs = []
    for rank, detector in enumerate(policy.detectors):
        hits = (
            f"filter({find_all('text', detector.pattern)}, hit -> {detector.is_valid})"
        )
        hits = (
            hits if context_chars is None else with_context("text", hits, context_chars)
        )
        group = detector.group if policy.protect_groups else "NULL"
        struct_fields = fields.format(
            rank=rank, kind=literal(detector.kind), entity=detector.entity, group=group
        )
        detector_exprs.append(
            f"IF({detector.may_occur}, transform({hits}, hit -> named_struct({struct_fields})), array())"
        )
    return f"concat({', '.join(detector_exprs)})"


def find_disclosing_terms(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each ``term`` above the disclosure threshold, with its maximum ``disclosure`` and its ``replacement``.

    A term is generalised to its ``broader`` term in ``taxonomy``, falling back to its first three characters.
    """
    texts = docs.selectExpr(f"{CLEAN_TEXT_EXPR} AS text")
    term_counts = (
        texts.selectExpr(f"explode(array_distinct({_extract_terms('text')})) AS term")
        .groupBy("term")
        .count()
    )
    vocabulary, metrics = stage_with_metrics(
        term_counts.toDF("term", "n_term"), total="coalesce(sum(n_term), 0)"
    )
    pairs = stage(_with_broader_terms(_count_cooccurrences(texts, policy), taxonomy))
    entity_counts = pairs.groupBy("entity").agg(*exprs("sum(n_documents) AS n_entity"))

    def find_above_threshold(term_col: str, frequencies: DataFrame) -> DataFrame:
        joint_counts = pairs.groupBy("entity", term_col).agg(
            *exprs("sum(n_documents) AS n_both", "count(DISTINCT variant) AS n")
        )
        prior = f"n_entity / {literal(metrics['total'])}"
        disclosure = f"max(try_divide(ln(least(n_both / n_term, 1) / ({prior})), -ln({prior}))) AS disclosure"
        supported = stage(
            joint_counts.filter(f"n >= {policy.min_texts}").join(
                stage(entity_counts), "entity"
            )
        )
        scored = (
            supported.join(frequencies, term_col)
            .groupBy(*exprs(f"struct({term_col}) AS key"))
            .agg(*exprs(disclosure))
        )
        return scored.filter(f"disclosure > {literal(policy.max_disclosure)}").select(
            "key.*", "disclosure"
        )

    broader_counts = (
        _with_broader_terms(vocabulary, taxonomy)
        .groupBy("broader")
        .agg(*exprs("sum(n_term) AS n_term"))
    )
    unsafe = find_above_threshold("broader", stage(broader_counts)).selectExpr(
        "broader", "true AS is_unsafe"
    )
    terms = _with_broader_terms(
        find_above_threshold("term", vocabulary), taxonomy
    ).join(unsafe, "broader", "left")
    return terms.selectExpr(
        "term",
        "disclosure",
        f"IF(is_unsafe OR broader IS NULL, '{REDACTION_MARKER}', broader) replacement",
    )


def _count_cooccurrences(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Count documents per ``entity``, co-occurring ``term`` and text hash (``variant``)."""
    width = policy.context_chars
    # Drop the term at the edge of a full context window, as it may be truncated.
    before = f"IF(length(hit.before) < {width}, hit.before, regexp_replace(hit.before, {literal('^' + _TERM_PATTERN)}, ''))"
    after = f"IF(length(hit.after) < {width}, hit.after, regexp_replace(hit.after, {literal(_TERM_PATTERN + r'\z')}, ''))"
    entities = "transform(array_compact(array({entity}, {group})), name -> xxhash64({kind}, name))"
    mentions = _detect_identifiers(policy, f"'entities', {entities}, 'hit', hit", width)
    texts_with_ids = texts.selectExpr(
        "text", "xxhash64(text) AS variant", "monotonically_increasing_id() AS document"
    )
    contexts = stage(
        texts_with_ids.selectExpr(
            "variant", "document", f"inline({mentions})"
        ).selectExpr("* EXCEPT (hit)", f"concat({before}, ' ', {after}) AS nearby")
    )
    terms = contexts.selectExpr(
        "*", f"explode(array_distinct({_extract_terms('nearby')})) AS term"
    )
    pairs = terms.selectExpr("*", "explode(entities) AS entity")
    return pairs.groupBy("entity", "term", "variant").agg(
        *exprs("count(DISTINCT document) AS n_documents")
    )


def _with_broader_terms(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    stem = "IF(length(term) > 4, concat(left(term, 3), '*'), NULL)"
    if taxonomy is None:
        return terms.selectExpr("*", f"{stem} AS broader")
    lookup = taxonomy.groupBy(*exprs("lower(term) AS term")).agg(
        *exprs("min(broader) AS listed")
    )
    return terms.join(lookup, "term", "left").selectExpr(
        "* EXCEPT (listed)", f"coalesce(listed, {stem}) AS broader"
    )


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each occurrence of the staged ``terms``, with its index (``place``) among the terms of its text.

    If ``terms`` is too large to broadcast, common non-disclosing terms are filtered out before the shuffle instead.
    They account for most of any text and all of its hot keys. Which of them the sample finds doesn't affect the result.
    """

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "digest", f"posexplode({_extract_terms('text')}) AS (place, term)"
        )

    if is_broadcastable(terms):
        return explode_terms(texts.limit(0) if terms.isEmpty() else texts).join(
            terms.hint("broadcast"), "term"
        )
    sample = explode_terms(
        texts.sample(min(1.0, _COMMON_SAMPLE / max(texts.count(), 1)), seed=0)
    )
    counts = (
        sample.filter(f"length(term) <= {_COMMON_LENGTH}")
        .groupBy("term")
        .count()
        .filter("count > 1")
    )
    common = stage(
        counts.join(terms, "term", "left_anti")
        .orderBy("count", ascending=False)
        .limit(_COMMON_TERMS)
    )
    return (
        explode_terms(texts)
        .join(common.hint("broadcast"), "term", "left_anti")
        .join(terms.hint("merge"), "term")
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` to redact and the ``sanitised`` text for each input row.

    A span has ``start``, ``end``, ``replacement`` and ``kind`` (a detector's kind, or ``term``). Spans are sorted by
    start, then by detector order. Identifiers may overlap, and terms inside them are omitted. ``terms`` defaults to
    ``find_disclosing_terms`` on these documents. Terms are redacted whether or not the entity appears nearby.

    Null text is treated as empty and has no spans. Duplicate rows and null ids each produce an output row; duplicates
    count as separate documents but not as distinct texts. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    terms = find_disclosing_terms(docs, policy) if terms is None else terms
    texts = docs.selectExpr("doc_id", f"{CLEAN_TEXT_EXPR} AS text").selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest"
    )
    occurrences = _find_term_occurrences(
        texts, stage_narrow(terms.select("term", "replacement"))
    )
    replacements = occurrences.groupBy("digest").agg(
        *exprs("collect_set(struct(place, replacement)) AS telling")
    )

    identifiers = _detect_identifiers(
        policy,
        "'start', hit.start, 'rank', {rank}, 'end', hit.end, 'kind', {kind}, 'by', upper('[' || {kind} || ']')",
    )
    term_span = f"""named_struct('start', words[told.place].start, 'rank', {len(policy.detectors)},
        'end', words[told.place].end, 'kind', 'term', 'by', told.replacement)"""
    term_spans = bind(
        "words",
        find_all("text", _TERM_PATTERN),
        f"transform(telling, told -> {term_span})",
    )
    sorted_spans = (
        f"sort_array(concat({identifiers}, IF(telling IS NULL, array(), {term_spans})))"
    )
    filtered_spans = bind(
        "reached",
        reach("ordered"),
        "filter(ordered, (s, i) -> s.kind != 'term' OR s.end > reached[i])",
    )
    span = "named_struct('kind', s.kind, 'start', s.start, 'end', s.end, 'replacement', s.by)"
    spans = bind("ordered", sorted_spans, f"transform({filtered_spans}, s -> {span})")
    annotated = texts.join(stage_lookup_table(replacements), "digest", "left")
    annotated = annotated.selectExpr(
        "doc_id", "text", f"explode(array({spans})) AS spans"
    )
    return annotated.selectExpr(
        "doc_id", "spans", f"{replace_spans('text', 'spans')} AS sanitised"
    )
