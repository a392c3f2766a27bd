"""Quality filtering as a short-circuit cascade: the rules with the most rejections per unit of cost run first.

Rule order affects the run time and which rule is reported for a rejection, but never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from counterweight.functions.sql import exprs
from counterweight.llm.batches import (
    CLEAN_TEXT_EXPR,
    iter_chunks,
    configure_arrow_batch_size,
)
from counterweight.llm.quality_rules import STANDARD_RULES, Rule

SAMPLE_SIZE = 4000


@dataclass(frozen=True)
class RuleProfile:
    """CPU seconds per rule on a sample, and the number of documents that failed each combination of rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self) -> list[str]:
        """Order rules greedily by descending rejections per second, counting only documents that passed earlier rules.

        A rule made redundant by an earlier one therefore moves to the end. Ties go to the cheaper rule.
        """
        pending, remaining_outcomes, ordered = (
            sorted(self.seconds, key=self.seconds.get),
            dict(self.outcomes),
            [],
        )

        def rejections_per_second(name: str) -> float:
            return sum(
                n for failed, n in remaining_outcomes.items() if name in failed
            ) / max(self.seconds[name], 1e-9)

        while pending:
            best = max(pending, key=rejections_per_second)
            pending.remove(best)
            ordered.append(best)
            remaining_outcomes = {
                failed: n
                for failed, n in remaining_outcomes.items()
                if best not in failed
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_size: int = SAMPLE_SIZE
) -> RuleProfile:
    """Profile each rule on the executors, using about ``sample_size`` documents sampled from the whole table."""
    configure_arrow_batch_size(docs.sparkSession)
    sample = docs.selectExpr(f"{CLEAN_TEXT_EXPR} AS text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    schema = pa.schema(
        {
            "rules": pa.list_(pa.string()),
            "n_documents": pa.int64(),
            "seconds": pa.float64(),
        }
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            failed_rules, rows = [()] * len(texts), []
            for name, rule in rules.items():
                start = time.thread_time()
                rejected = rule(texts)
                rows.append(((name,), 0, time.thread_time() - start))
                for row in np.flatnonzero(rejected):
                    failed_rules[row] += (name,)
            rows += [
                (names, count, 0.0) for names, count in Counter(failed_rules).items()
            ]
            yield pa.record_batch(list(zip(*rows)), schema)

    stats = sample.mapInArrow(
        profile_batches, "rules array<string>, n_documents long, seconds double"
    )
    totals = (
        stats.groupBy("rules")
        .agg(*exprs("sum(n_documents) AS n", "sum(seconds) AS seconds"))
        .collect()
    )
    return RuleProfile(
        seconds={
            name: sum(row.seconds for row in totals if row.rules == [name])
            for name in rules
        },
        outcomes={frozenset(row.rules): row.n for row in totals if row.n},
    )


@dataclass(frozen=True)
class Cascade:
    """Quality rules in execution order."""

    rules: Mapping[str, Rule]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Mapping[str, Rule] = STANDARD_RULES,
        sample_size: int = SAMPLE_SIZE,
    ) -> "Cascade":
        """Order the rules by profiling them on a corpus. An empty table preserves the input order."""
        return cls(
            {
                name: rules[name]
                for name in profile_rules(docs, rules, sample_size).order()
            }
        )

    def first_failures(self, texts: pa.Array) -> pa.Array:
        """Return the name of the first rule each text fails, or null. Rejected texts skip the remaining rules."""
        failures = np.full(len(texts), None)
        active_indices = np.arange(len(texts))
        for name, rule in self.rules.items():
            if not len(active_indices):
                break
            rejected = rule(texts)
            failures[active_indices[rejected]] = name
            active_indices = active_indices[~rejected]
            texts = texts.filter(~rejected)
        return pa.array(failures, pa.string())

    def rejected_by(self) -> Column:
        """Return a column expression that applies ``first_failures`` to the ``text`` column."""

        @arrow_udf("string")
        def run_cascade(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.first_failures(chunk) for chunk in iter_chunks(texts)]
            )

        return run_cascade(expr(CLEAN_TEXT_EXPR))


def evaluate_quality(docs: DataFrame, cascade: Cascade | None = None) -> DataFrame:
    """Add or replace the ``rejected_by`` column: the first failed rule, or null if the document passes all rules.

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows and null ids are kept.
    Null text is treated as empty, which the standard rules reject as too short. Empty input returns no rows.
    """
    return docs.withColumn("rejected_by", (cascade or Cascade.fit(docs)).rejected_by())


def drop_low_quality(docs: DataFrame, cascade: Cascade | None = None) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return docs.filter((cascade or Cascade.fit(docs)).rejected_by().isNull())
