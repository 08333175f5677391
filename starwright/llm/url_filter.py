"""Check web captures against the blocklists and allowlists in effect at fetch time.

Each list is a log of timestamped entries. An entry is valid until the same list's next entry for
the same pattern, and an as-of join finds the validity intervals that contain a page's fetch time.
Only DataFrame functions and equi-joins are used, so the lists can be as large as the crawl.

Time columns may be dates or timestamps. Values without a time zone are interpreted as UTC.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from starwright.operators.columns import require_columns
from starwright.operators.joins import inner_join, lookup
from starwright.storage.scratch import Scratch

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user, then the host, an optional port and the path.
URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^:/?#\s]*)[^/?#]*([^?#]*)"
)
IP_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"

# In microseconds: a time slice spans about 72 minutes, and END_OF_TIME is after the year 9999.
SLICE_BITS = 32
END_OF_TIME = 2**58

OUTCOME_COLUMNS = ("blocked", "list_name", "rule", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (`list_name`, `pattern`, `action`, `effective_at`) to validity intervals.

    A pattern is a host with an optional path, and also matches subdomains and subpaths. Each
    interval has the normalized pattern as its `rule`, a `blocked` flag, and a range from
    `valid_from` (inclusive) to `valid_to` (exclusive, null for an open interval).

    Entries are deduplicated. Those without a host, a time or one of the `ACTIONS` are ignored.
    A null `list_name` is treated as a list of its own. Windows are partitioned by time slice, so
    sorting a long history is spread across many tasks.
    """
    require_columns(
        entries, ["list_name", "pattern", "action", "effective_at"], "the list entries"
    )
    precedence = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    effective_micros = _to_epoch_micros(entries, "effective_at")
    rule_keys = ["list_name", "rule", "host_depth", "path_depth"]
    changes = (
        _parse_url(
            entries,
            "pattern",
            "list_name",
            "effective_at",
            precedence.alias("strength"),
        )
        .filter("size(labels) > 0 AND strength > 0 AND effective_at IS NOT NULL")
        .groupBy(
            "list_name",
            _rule(F.col("labels"), F.col("segments")).alias("rule"),
            F.size("labels").alias("host_depth"),
            F.size("segments").alias("path_depth"),
            F.shiftright(effective_micros, SLICE_BITS).alias("slice"),
            F.col("effective_at").alias("valid_from"),
        )
        .agg(F.max("strength").alias("strength"))
    )
    next_slice = F.lead(F.min("valid_from")).over(
        Window.partitionBy(rule_keys).orderBy("slice")
    )
    slices = changes.groupBy(*rule_keys, "slice").agg(next_slice.alias("next_slice"))
    slice_window = Window.partitionBy(*rule_keys, "slice").orderBy("valid_from")
    next_change = F.lead("valid_from").over(slice_window)
    is_blocked = F.col("strength") == len(ACTIONS)
    return (
        inner_join(changes, slices, [*rule_keys, "slice"])
        .withColumn("valid_to", F.coalesce(next_change, "next_slice"))
        .filter(F.col("strength") > 1)
        .select(*rule_keys, is_blocked.alias("blocked"), "valid_from", "valid_to")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the `OUTCOME_COLUMNS` to every row of `captures` (`url`, `fetched_at`, ...).

    Among the rules valid at fetch time, precedence goes to the longest host, then the longest path,
    then block over allow, then the list name that sorts last. URLs are normalized, so scheme, user,
    port, query, fragment, host case, percent-encoding and dot segments do not affect matching.

    Captures with no matching interval, no host or no time are not blocked and have nulls in the
    other outcome columns. Duplicate rows are preserved. Existing outcome columns are replaced.
    """
    require_columns(captures, ["url", "fetched_at"], "the captures")
    scratch = Scratch(captures.sparkSession)
    bucketed_intervals, max_depths = scratch.stage_measured(
        _bucket_intervals(build_validity_intervals(entries)),
        hosts=F.coalesce(F.max("host_depth"), F.lit(1)),
        paths=F.zeroifnull(F.max("path_depth")),
    )
    probes = _explode_candidate_rules(
        captures, max_depths["hosts"], max_depths["paths"]
    )
    bucket_widths = bucketed_intervals.select("rule", "cell_bits").distinct()
    bucketed_probes = inner_join(
        probes, bucket_widths, "rule", keys_like=probes
    ).withColumn("cell", F.expr("shiftright(instant, cell_bits)"))
    candidates = inner_join(
        bucketed_probes,
        bucketed_intervals,
        ["rule", "cell_bits", "cell"],
        keys_like=probes,
    )
    outcomes = (
        candidates.filter("instant >= opens AND instant < closes")
        .groupBy("url", "fetched_at")
        .agg(
            F.max(F.struct("host_depth", "path_depth", *OUTCOME_COLUMNS)).alias("best")
        )
        .select("url", "fetched_at", *(f"best.{name}" for name in OUTCOME_COLUMNS))
    )
    annotated = lookup(
        captures.drop(*OUTCOME_COLUMNS),
        scratch.stage(outcomes),
        ["url", "fetched_at"],
        keys_like=captures,
    )
    return annotated.withColumn("blocked", F.coalesce("blocked", F.lit(False)))


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Assign each interval to the one or two time buckets it overlaps, sized to match its length.

    A list's intervals for one rule do not overlap, so each bucket holds only a few, and a capture
    joins to a bounded number of intervals no matter how often its rule has changed.
    """
    end_micros = F.coalesce(_to_epoch_micros(intervals, "valid_to"), F.lit(END_OF_TIME))
    buckets_sql = (
        "sequence(shiftright(opens, cell_bits), shiftright(closes - 1, cell_bits))"
    )
    return (
        intervals.withColumns(
            {"opens": _to_epoch_micros(intervals, "valid_from"), "closes": end_micros}
        )
        .withColumn("cell_bits", F.expr("4 * length(hex(closes - opens))"))
        .withColumn("cell", F.explode(F.expr(buckets_sql)))
    )


def _explode_candidate_rules(
    captures: DataFrame, max_host_depth: int, max_path_depth: int
) -> DataFrame:
    """Return one row per capture and rule that could match it, up to the given depths."""
    timestamped = captures.filter("fetched_at IS NOT NULL")
    host_depths_sql = f"sequence(1, greatest(least(size(labels), {max_host_depth}), 1))"
    path_depths_sql = f"sequence(0, least(size(segments), {max_path_depth}))"
    candidate_rule = _rule(
        F.expr("slice(labels, -hosts, hosts)"), F.expr("slice(segments, 1, paths)")
    )
    return (
        _parse_url(
            timestamped,
            "url",
            "url",
            "fetched_at",
            _to_epoch_micros(timestamped, "fetched_at").alias("instant"),
        )
        .withColumn("hosts", F.explode(F.expr(host_depths_sql)))
        .withColumn("paths", F.explode(F.expr(path_depths_sql)))
        .select("url", "fetched_at", "instant", candidate_rule.alias("rule"))
    )


def _parse_url(
    df: DataFrame, url_column: str, *passthrough_columns: Column | str
) -> DataFrame:
    """Split a URL into host `labels` and path `segments`. An IP address is a single label."""
    host = F.btrim(F.lower(F.regexp_extract(url_column, URL_PATTERN, 1)), F.lit("*."))
    path = F.rtrim(F.regexp_extract(url_column, URL_PATTERN, 2))
    decoded = F.try_url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    segments = F.filter(
        F.split(F.coalesce(decoded, "path"), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    labels = F.when(F.col("host").rlike(IP_HOST_PATTERN), F.array("host")).otherwise(
        F.array_remove(F.split("host", r"\."), "")
    )
    resolved_sql = """aggregate(steps, CAST(array() AS array<string>), (above, step) ->
        IF(step = '..', slice(above, 1, greatest(size(above) - 1, 0)), above || array(step)))"""
    return (
        df.select(
            F.struct(*passthrough_columns).alias("carried"),
            host.alias("host"),
            path.alias("path"),
        )
        .select("carried", labels.alias("labels"), segments.alias("steps"))
        .selectExpr(
            "carried.*",
            "labels",
            f"IF(array_contains(steps, '..'), {resolved_sql}, steps) AS segments",
        )
    )


def _rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _to_epoch_micros(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, TimestampType):
        return F.unix_micros(column)
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(
        f"timestampdiff(MICROSECOND, {epoch}, CAST({column} AS timestamp_ntz))"
    )
