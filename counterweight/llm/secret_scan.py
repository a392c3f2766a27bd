"""Secret scanning: high-recall patterns find candidates, and a random forest filters out the false positives.

Detection, scoring and redaction run as a single SQL projection, with no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterweight.functions.sql import bind, literal
from counterweight.llm.batches import CLEAN_TEXT_EXPR
from counterweight.llm.forest import Forest
from counterweight.llm.secret_features import FEATURE_ARRAY, candidates
from counterweight.llm.spans import reach, replace_spans
from counterweight.sources.scratch import stage_with_metrics

MAX_TRAINING_ROWS = 100_000
SECRET_MARKER = "[SECRET]"


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the minimum score for classifying a candidate as a secret.

    Each row is scanned independently and without truncation, so duplicate rows and null ids are kept. Null or empty
    text has no candidates, a null path contributes no signal, other columns are ignored, and empty input returns no
    rows.
    """

    forest: Forest
    threshold: float = 0.5

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        n_trees: int = 16,
        max_depth: int = 9,
    ) -> "SecretScanner":
        """Train a scanner on findings in the ``scan`` output schema with verified ``is_secret`` labels.

        Requires ``value``, ``before``, ``after``, ``path`` and ``is_secret``. Rows with a null value or label are
        ignored, and at most ``max_rows`` of the rest are sampled by hash.
        """
        labelled = findings.filter("value IS NOT NULL AND is_secret IS NOT NULL")
        labelled = labelled.selectExpr(
            "struct(value, before, after, path) AS c", "boolean(is_secret) AS label"
        )
        sample = (
            labelled.withColumn("lot", expr("xxhash64(c)"))
            .orderBy("lot", "label")
            .limit(max_rows)
        )
        training_df, metrics = stage_with_metrics(
            sample.selectExpr(f"{FEATURE_ARRAY} AS features", "label"),
            has_both="min(label) < max(label)",
        )
        if not metrics["has_both"]:
            raise ValueError(
                "Training needs findings that are secrets and findings that are not"
            )
        return cls(Forest.fit(training_df, n_trees, max_depth))

    @property
    def _score(self) -> str:
        return self.forest.probability(FEATURE_ARRAY)

    def classify(self, findings: DataFrame) -> DataFrame:
        """Add or replace the ``score`` and ``is_secret`` columns on findings from any scanner."""
        scored = findings.withColumn(
            "score", expr(bind("c", "struct(value, before, after, path)", self._score))
        )
        return scored.withColumn(
            "is_secret", expr(f"score >= {literal(self.threshold)}")
        )

    def scan(self, docs: DataFrame, path: str = "NULL") -> DataFrame:
        """Return one row per candidate with ``doc_id``, its offsets, value and context, ``score`` and ``is_secret``.

        All candidates are scored, but those nested inside a secret are not reported separately. ``path`` is a SQL
        expression for the document's source path.
        """
        texts = docs.selectExpr(
            "doc_id", f"{CLEAN_TEXT_EXPR} AS text", f"string({path}) AS origin"
        )
        is_secret = f"s.score >= {literal(self.threshold)}"
        max_secret_ends = reach(
            f"transform(scored, s -> named_struct('end', IF({is_secret}, s.c.end, 0)))"
        )
        non_nested = bind(
            "reached", max_secret_ends, "filter(scored, (s, i) -> s.c.end > reached[i])"
        )
        scored = f"transform({candidates('text', 'origin')}, c -> named_struct('c', c, 'score', {self._score}))"
        findings = texts.selectExpr(
            "doc_id", f"explode({bind('scored', scored, non_nested)}) AS s"
        )
        return findings.selectExpr(
            "doc_id", "s.c.*", "s.score", f"{is_secret} AS is_secret"
        )

    def redact(
        self, docs: DataFrame, path: str = "NULL", marker: str = SECRET_MARKER
    ) -> DataFrame:
        """Replace every secret in ``text`` with ``marker``, keeping all rows and columns. Null text stays null."""
        secrets = f"filter({candidates('text', 'origin')}, c -> {self._score} >= {literal(self.threshold)})"
        spans = f"transform({secrets}, c -> named_struct('start', c.start, 'end', c.end, 'replacement', marker))"
        texts = docs.selectExpr(
            "struct(*) AS given",
            f"{CLEAN_TEXT_EXPR} AS text",
            f"string({path}) AS origin",
            f"{literal(marker)} AS marker",
        )
        redacted = expr(f"IF(given.text IS NULL, NULL, {replace_spans('text', spans)})")
        # The inline() generator prevents downstream filters and projections from recomputing the redacted text.
        return texts.select(
            texts["given"].withField("text", redacted).alias("row")
        ).selectExpr("inline(array(row))")
