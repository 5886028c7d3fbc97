"""Point-in-time filtering of web captures against the blocklists and allowlists in effect at fetch time.

A list is a history of dated entries ``(pattern, action, category, effective_on)``. A pattern is a host, which also
matches its subdomains, optionally followed by a path, which also matches its subpaths. The action is ``block``,
``allow`` or ``remove``. Entries are converted to validity intervals and collected into one sorted timeline per
pattern. The as-of join produces one row per capture and matching pattern, then uses binary search to find the
interval containing the fetch date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewatch.functions.search import with_count_at_most
from spindlewatch.llm.expressions import bind
from spindlewatch.operators.skew import salted_join
from spindlewatch.session import checkpoint_dataframe

# In ascending order of precedence, for resolving entries with the same pattern and date.
ACTIONS = ("remove", "allow", "block")
MAX_BROADCAST_BYTES = 64 << 20
INTERVAL_OVERHEAD_BYTES = 96
SECONDS_PER_DAY = 86_400
URL_PARTS = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+"  # optional scheme and userinfo
    r"(\[[0-9a-f:.]+\]|[^\s/?#:]+)(?::\d*)?(?=[/?#]|\s*$)"  # host and optional port
    r"([^?#]*)"  # path, up to any query or fragment
)
NUMERIC_HOST = r"^(\[.*\]|\d+(\.\d+){3})$"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to ``(pattern, action, category, valid_from, valid_to)`` intervals.

    Each entry is valid until the pattern's next entry. ``valid_to`` is exclusive, and null for the current entry.
    Patterns are normalised like URLs. Entries without a valid pattern, action or date are ignored. Entries are
    deduplicated to one per pattern and day: ``block`` takes precedence over ``allow``, and ``allow`` over
    ``remove``, with ties broken by the greatest category.
    """
    valid_entries = entries.select(
        bind(
            _parse_url(F.col("pattern")),
            lambda url: _format_pattern(url["labels"], url["segments"]),
        ).alias("pattern"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("precedence"),
        "action",
        "category",
        F.col("effective_on").try_cast("date").alias("valid_from"),
    ).filter("pattern != '' AND precedence > 0 AND valid_from IS NOT NULL")
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    return (
        valid_entries.groupBy("pattern", "valid_from")
        .agg(F.max(F.struct("precedence", "action", "category")).alias("entry"))
        .select(
            "pattern",
            "entry.action",
            "entry.category",
            "valid_from",
            next_valid_from.alias("valid_to"),
        )
        .filter("action != 'remove'")
    )


def url_verdicts(
    captures: DataFrame,
    entries: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Classify each distinct ``(page_id, url, fetched_at)`` capture by the entries in effect on its UTC fetch date.

    Adds ``host``, the matched ``pattern`` with its ``category`` and ``listed_since``, ``verdict`` and ``kept``. The
    pattern with the longest host takes precedence, then the one with the longest path. Matching ignores case,
    scheme, userinfo, port, query and fragment. ``kept`` is true for ``allowed`` and ``unlisted`` captures, and false
    for ``blocked``, ``malformed`` (null URL or no host) and ``undated`` (null timestamp) captures.
    Rows are deduplicated, ids may be null, and other columns are ignored. Empty ``captures`` gives empty output.
    If ``entries`` is empty, all valid captures are unlisted.

    The list is broadcast if its measured size is within ``max_broadcast_bytes``. Otherwise, the join salts its hot
    patterns.
    """
    timelines = checkpoint_dataframe(
        validity_intervals(entries)
        .groupBy("pattern")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("valid_from", "valid_to", "action", "category"))
            ).alias("timeline"),
            F.sum(
                F.octet_length(F.concat_ws("", "pattern", "category"))
                + INTERVAL_OVERHEAD_BYTES
            ).alias("bytes"),
        )
    )
    total_bytes, max_intervals, max_labels, max_segments = timelines.select(
        F.sum("bytes"),
        F.max(F.size("timeline")),
        F.max(F.size(_parse_url(F.col("pattern"))["labels"])),
        F.max(F.size(_parse_url(F.col("pattern"))["segments"])),
    ).first()

    lookups = captures.select(
        "page_id", "url", "fetched_at", F.inline(F.array(_parse_url(F.col("url"))))
    ).select(
        "page_id",
        "url",
        "fetched_at",
        F.nullif(F.array_join("labels", "."), F.lit("")).alias("host"),
        F.posexplode_outer(
            _covering_patterns(max_labels or 0, max_segments or 0)
        ).alias("specificity", "pattern"),
    )
    if (total_bytes or 0) <= max_broadcast_bytes:
        joined = lookups.join(F.broadcast(timelines), "pattern", "left")
    else:
        joined = salted_join(
            lookups.fillna({"pattern": ""}),
            timelines,
            ["pattern"],
            lookups.columns,
            "left",
        )

    seconds = F.unix_seconds("fetched_at")
    fetch_date = F.date_from_unix_date(
        ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast(
            "int"
        )
    )

    def get_midpoint(step: int) -> Column:
        return F.expr(f"get(timeline, (2 * begun + 1) * {step} - 1).valid_from")

    searched = with_count_at_most(
        joined, "begun", fetch_date, max_intervals or 0, get_midpoint
    )
    interval = F.get("timeline", F.col("begun") - 1)
    is_active = (F.col("begun") > 0) & (
        interval["valid_to"].isNull() | (fetch_date < interval["valid_to"])
    )
    entry_fields = (
        interval[name].alias(name) for name in ("action", "category", "valid_from")
    )
    entry = F.when(is_active, F.struct("specificity", "pattern", *entry_fields))
    verdict = (
        F.when(F.col("host").isNull(), "malformed")
        .when(F.col("fetched_at").isNull(), "undated")
        .when(F.col("entry.action") == "block", "blocked")
        .when(F.col("entry.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    capture_keys = ["page_id", "url", "fetched_at", "host"]
    return (
        searched.select(*capture_keys, entry.alias("entry"))
        .groupBy(*capture_keys)
        .agg(F.max("entry").alias("entry"))
        .select(
            *capture_keys,
            "entry.pattern",
            "entry.category",
            F.col("entry.valid_from").alias("listed_since"),
            verdict.alias("verdict"),
            verdict.isin("allowed", "unlisted").alias("kept"),
        )
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into host ``labels`` and path ``segments``. An IP address is one label; a malformed URL has none."""
    host, path = (
        F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), URL_PARTS, group)
        for group in (1, 2)
    )
    labels = bind(
        host,
        lambda name: F.when(name.rlike(NUMERIC_HOST), F.array(name)).otherwise(
            F.split(name, r"\.")
        ),
    )
    segments = F.split(F.rtrim(path), "/")
    return F.struct(
        F.array_remove(labels, "").alias("labels"),
        F.array_remove(segments, "").alias("segments"),
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Generate the patterns that match a URL, from least to most specific, up to the list's maximum depth."""
    labels = F.col("labels")
    segments = F.col("segments")
    label_count = F.least(F.size(labels), F.lit(max_labels))
    depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))

    def build_path_patterns(count: Column) -> Column:
        return F.transform(
            depths,
            lambda depth: _format_pattern(
                F.slice(labels, -count, count), F.slice(segments, 1, depth)
            ),
        )

    return F.when(
        label_count > 0,
        F.flatten(F.transform(F.sequence(F.lit(1), label_count), build_path_patterns)),
    )
