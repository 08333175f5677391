"""Tests for the point-in-time URL rule join against a replay of the lists. All URLs are fictional."""

import random
import re
from datetime import date, datetime, timedelta

from starwright.llm.url_filter import ACTIONS, apply_url_rules, build_validity_intervals
from tests.support import assert_rows, get_executed_plan, frame

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def timestamp_for_day(day_offset):
    return datetime(2024, 3, 1) + timedelta(days=day_offset)


def compute_expected_outcome(entries, url, fetched_at):
    """Return (blocked, list name, pattern) from the latest entry per list and pattern as of the fetch."""
    latest_actions = {}
    for list_name, pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        if effective_at <= fetched_at:
            latest_actions[list_name, pattern] = action
    host, _, path = url.partition("/")
    matching_rules = []
    for (list_name, pattern), action in latest_actions.items():
        rule_host, _, rule_path = pattern.partition("/")
        path_matches = not rule_path or f"{path}/".startswith(f"{rule_path}/")
        if action != "remove" and f".{host}".endswith(f".{rule_host}") and path_matches:
            matching_rules.append(
                (len(rule_host), len(rule_path), action == "block", list_name, pattern)
            )
    return max(matching_rules)[2:] if matching_rules else (False, None, None)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("ads", "*.Shop.example", "block", timestamp_for_day(0)),
        ("ads", "*.Shop.example", "block", timestamp_for_day(0)),
        ("ads", "https://shop.example/", "remove", timestamp_for_day(0.001)),
        ("ads", "shop.example", "allow", timestamp_for_day(9)),
        ("ads", "shop.example", "REMOVE", timestamp_for_day(9)),
        (None, "shop.example/a/", "block", timestamp_for_day(1)),
        *[
            ("ads", None, "block", timestamp_for_day(1)),
            ("ads", "/path", "block", timestamp_for_day(1)),
        ],
        *[
            ("ads", "x.example", "watch", timestamp_for_day(1)),
            ("ads", "x.example", "block", None),
        ],
    ]
    assert_rows(
        build_validity_intervals(frame(spark, ENTRIES_SCHEMA, entries)).drop(
            "host_depth", "path_depth"
        ),
        [
            (
                "ads",
                "shop.example",
                True,
                timestamp_for_day(0),
                timestamp_for_day(0.001),
            ),
            ("ads", "shop.example", False, timestamp_for_day(9), None),
            (None, "shop.example/a", True, timestamp_for_day(1), None),
        ],
    )


def test_outcomes_match_reference_replay(spark, many_tasks):
    rng = random.Random(0)
    hosts = ["test", "a.test", "a.test", "a.test", "b.a.test", "ba.test", "c.b.a.test"]
    paths = ["", "", "/x", "/x/y", "/xy", "/x/y/z"]

    def generate_url_and_timestamp():
        timestamp = timestamp_for_day(
            rng.randrange(40) + rng.choice([0, 0, 1e-6, 0.02, 0.5])
        )
        return rng.choice(hosts) + rng.choice(paths), timestamp

    timestamped_patterns = [generate_url_and_timestamp() for _ in range(300)]
    entries = [
        (rng.choice("pq"), pattern, rng.choice(ACTIONS), effective_at)
        for pattern, effective_at in timestamped_patterns
    ]
    captures = [generate_url_and_timestamp() for _ in range(900)] + [
        ("a.test", timestamp_for_day(-1)),
        ("a.test", timestamp_for_day(9999)),
    ]
    result_df = apply_url_rules(
        frame(spark, CAPTURES_SCHEMA, captures), frame(spark, ENTRIES_SCHEMA, entries)
    )
    expected = [
        (*capture, *compute_expected_outcome(entries, *capture)) for capture in captures
    ]
    assert_rows(result_df.drop("valid_from", "valid_to"), expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_urls_are_normalised_before_matching(spark):
    patterns = ["bad.example/a b", "10.0.0.1", "[::1]"]
    entries = [("x", pattern, "block", date(2024, 3, 1)) for pattern in patterns]
    blocked_urls = [
        "HTTPS://user:pw@WWW.Bad.Example.:8080/a%20b/c?q=1#top",
        " //bad.example//./z/../a b ",
        "bad.example/a b" + "/deep" * 5000,
        *["http://10.0.0.1/", "http://10.0.0.1/", "http://[::1]:80/%zz"],
    ]
    allowed_urls = [
        *[
            "http://bad.example/a+b",
            "http://bad.example/A b",
            "http://bad.example?/a b",
        ],
        *["http://bad.example@good.example/a b", "http://9.10.0.0.1", "", "???", None],
    ]
    expected = [
        (url, timestamp_for_day(0), url in blocked_urls)
        for url in blocked_urls + allowed_urls
    ] + [(blocked_urls[0], None, False)]
    captures_df = frame(spark, CAPTURES_SCHEMA, [row[:2] for row in expected])
    conflicting_df = captures_df.selectExpr(
        "*", "1 AS Blocked", "2 AS rule", "3 AS instant"
    )
    conflicting_df = conflicting_df.selectExpr(
        "*", "4 AS _salt", "5 AS _join_key_0", "6 AS `a.b`"
    )
    entries_df = frame(spark, ENTRIES_SCHEMA.replace("timestamp_ntz", "date"), entries)
    result_df = apply_url_rules(conflicting_df, entries_df)
    assert_rows(
        result_df.filter("instant = 3").select("url", "fetched_at", "blocked"), expected
    )


def test_handles_empty_inputs(spark):
    captures_df = frame(spark, CAPTURES_SCHEMA, [("a.test", timestamp_for_day(0))])
    unmatched_df = apply_url_rules(captures_df, frame(spark, ENTRIES_SCHEMA, []))
    assert_rows(
        unmatched_df, [("a.test", timestamp_for_day(0), False, None, None, None, None)]
    )
    entries_df = frame(
        spark, ENTRIES_SCHEMA, [("x", "a.test", "block", timestamp_for_day(0))]
    )
    assert apply_url_rules(captures_df.limit(0), entries_df).isEmpty()
