"""URL filtering against blocklists and allowlists as of each page's fetch time.

Matching is point-in-time: a domain that was hijacked for a month keeps its earlier and later captures, and the captures
from that month stay blocked after it is cleared. Implemented entirely with SQL functions, joins and windows.
"""

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs, literal
from counterweight.llm.tables import stage_lookup_table, stage_narrow
from counterweight.operators.relational import as_of_join
from counterweight.sources.scratch import stage_with_metrics

# Matches an optional scheme and user info, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = literal(
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"
)


def _parse_url(url: str) -> list[str]:
    """Return SQL expressions that split a URL or pattern into lowercase host ``labels`` and decoded path ``segments``."""
    path = rf"btrim(regexp_extract({url}, {_URL_PATTERN}, 2), ' \t\r\n')"
    decoded_path = f"coalesce(try_url_decode(replace({path}, '+', '%2B')), {path})"
    return [
        f"array_remove(split(lower(regexp_extract({url}, {_URL_PATTERN}, 1)), '[.]'), '') AS labels",
        f"array_remove(split({decoded_path}, '/'), '') AS segments",
    ]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into half-open validity intervals [``valid_from``, ``valid_to``).

    An entry has ``list_name``, ``pattern``, ``action``, ``listed_on`` and ``expires_on``. The last two are timestamps;
    a date means midnight in the session time zone. A pattern is a host, which also matches its subdomains, with an
    optional path, which also matches its subpaths. ``block`` and ``allow`` apply until they expire or until the list's
    next entry for that pattern, which may be ``remove``. Open-ended intervals have a null ``valid_to``.

    Ties on timestamp are broken by action (``block``, then ``allow``, then ``remove``) and then by latest expiry. The
    window over entries is partitioned by day, so a pattern may be listed any number of times. Entries without a host,
    timestamp or known action are ignored, and a null list name is treated as an empty string.
    """
    parsed = entries.selectExpr(
        "coalesce(list_name, '') AS list_name",
        *_parse_url("pattern"),
        "timestamp(listed_on) AS valid_from",
        "timestamp(expires_on) AS expires_on",
        "array_position(array('remove', 'allow', 'block'), lower(action)) AS strength",
    ).filter("size(labels) > 0 AND valid_from IS NOT NULL AND strength > 0")
    grouped = parsed.groupBy("list_name", "labels", "segments", "valid_from")
    deduplicated = stage_narrow(
        grouped.agg(
            *exprs(
                "max(struct(strength, expires_on IS NULL AS is_open, expires_on)) AS entry"
            )
        ).selectExpr(
            "list_name",
            "concat_ws('/', array_join(labels, '.'), segments) AS pattern",
            "elt(int(entry.strength), 'remove', 'allow', 'block') AS action",
            "valid_from",
            "entry.expires_on AS valid_to",
            "size(labels) AS n_labels",
            "size(segments) AS n_segments",
        )
    )
    with_day = deduplicated.selectExpr("*", "date(valid_from) AS day")
    day_keys = ["list_name", "pattern", "day"]
    next_day_expr = "lead(min(valid_from)) OVER (PARTITION BY list_name, pattern ORDER BY day) AS next_day"
    next_in_day_expr = f"lead(valid_from) OVER (PARTITION BY {', '.join(day_keys)} ORDER BY valid_from)"
    return (
        with_day.join(
            with_day.groupBy(*day_keys).agg(*exprs(next_day_expr)).hint("merge"),
            day_keys,
        )
        .withColumn(
            "valid_to", *exprs(f"least({next_in_day_expr}, next_day, valid_to)")
        )
        .select(deduplicated.columns)
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url`` and ``fetched_at`` with a ``blocked`` flag and the matching entry.

    Among the entries active at fetch time, precedence goes to the longest path, then the longest host, then ``block``,
    then the list name that sorts last. If no entry matches, as for a null or empty URL or a null timestamp, the capture
    is not blocked and ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` are null. URLs may have
    any length. Duplicate rows and null IDs are preserved, and other columns are ignored. Either input may be empty.

    The first as-of join finds the entries active at the start of each hour, once per distinct pattern and hour. The
    second runs within each hour to limit skew: even a host with a third of all captures is split across windows.
    """
    intervals, max_depth = stage_with_metrics(
        build_validity_intervals(entries),
        labels="coalesce(max(n_labels), 1)",
        segments="coalesce(max(n_segments), 0)",
    )
    captures = captures.selectExpr("struct(page_id, url, fetched_at) AS capture")
    fetched_at = "timestamp(capture.fetched_at)"
    entry_keys = ["pattern", "list_name"]
    candidates = (
        captures.selectExpr(
            "capture", _truncate_to_hour(fetched_at), *_parse_url("capture.url")
        )
        .filter("size(labels) > 0 AND hour IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(labels), {max_depth['labels']}))) AS n",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_depth['segments']}))) AS m",
        )
        .selectExpr("*", "array_join(slice(labels, -n, n), '.') AS host")
        .selectExpr(
            "capture", "hour", "concat_ws('/', host, slice(segments, 1, m)) AS pattern"
        )
    )
    hours = stage_narrow(
        candidates.drop("capture")
        .distinct()
        .join(intervals.select(*entry_keys).distinct(), "pattern")
    )
    active_at_start = as_of_join(
        hours, intervals, entry_keys, at="hour", since="valid_from"
    ).filter(_is_active("hour"))
    started_in_hour = intervals.selectExpr("*", _truncate_to_hour("valid_from")).join(
        hours, [*entry_keys, "hour"], "left_semi"
    )
    history = stage_narrow(active_at_start.unionByName(started_in_hour))
    matched = candidates.join(
        stage_lookup_table(history.select(*entry_keys, "hour").distinct()),
        ["pattern", "hour"],
    ).distinct()
    active = as_of_join(
        matched, history, [*entry_keys, "hour"], fetched_at, "valid_from"
    ).filter(_is_active(fetched_at))
    precedence = (
        "struct(n_segments, n_labels, action, list_name, pattern, valid_from, valid_to)"
    )
    best_matches = active.groupBy("capture").agg(*exprs(f"max({precedence}) AS ruling"))
    return captures.join(stage_narrow(best_matches), "capture", "left").selectExpr(
        "capture.*",
        "ruling.action <=> 'block' AS blocked",
        *(
            f"ruling.{name}"
            for name in ("list_name", "pattern", "action", "valid_from", "valid_to")
        ),
    )


def _truncate_to_hour(timestamp: str) -> str:
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600)) AS hour"


def _is_active(timestamp: str) -> str:
    return f"action IS NOT NULL AND (valid_to IS NULL OR {timestamp} < valid_to)"


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that ``evaluate_captures`` marks as blocked, leaving the other rows unchanged."""
    join_key = "struct(page_id, url, fetched_at) AS capture"
    blocked = stage_lookup_table(
        evaluate_captures(captures, entries).filter("blocked").selectExpr(join_key)
    )
    return (
        captures.selectExpr(join_key, "struct(*) AS given")
        .join(blocked, "capture", "left_anti")
        .select("given.*")
    )
