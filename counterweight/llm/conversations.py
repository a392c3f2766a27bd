"""Build the input for the chat operators: one row per conversation, with ``conv_id`` and ordered ``turns``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs


def _turn_struct(role_expr: str, text_expr: str) -> str:
    fields = {"role": role_expr, "text": text_expr}
    return f"struct({', '.join(f"make_valid_utf8(coalesce(string({v}), '')) AS {k}" for k, v in fields.items())})"


# Normalized turns shared by all operators: non-null and valid UTF-8 throughout.
CLEAN_TURNS_EXPR = f"transform(coalesce(turns, array()), given -> {_turn_struct('given.role', 'given.text')})"


def collect_turns(df: DataFrame, keys: Sequence[str] = ("conv_id",)) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Null roles and texts become empty strings. Turns are sorted by turn number (nulls first), then by role and text;
    duplicate rows and turn numbers are kept. Rows with a null ``conv_id`` are dropped. Other columns are ignored unless
    listed in the grouping ``keys``. As with documents, each conversation must fit in a single row.
    """
    turns = df.filter("conv_id IS NOT NULL").selectExpr(
        *keys, "turn", f"{_turn_struct('role', 'text')} AS said"
    )
    return turns.groupBy(*keys).agg(
        *exprs("sort_array(collect_list(struct(turn, said))).said AS turns")
    )
