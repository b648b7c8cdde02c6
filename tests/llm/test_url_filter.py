"""Tests for URL filtering. All hosts, blocklists and allowlists are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from urllib.parse import urlsplit

from pyspark.sql.functions import lit, unix_seconds

from pegflow.llm.url_filter import (
    normalize_url,
    filter_captures,
    build_validity_intervals,
)

EVENTS_SCHEMA = "list_name string, verdict string, pattern string, action string, effective_at long, expires_at long"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at long"


def brute_force(captures: list[tuple], events: list[tuple]) -> Counter:
    """Compute expected results by replaying each entry's events up to each fetch time. Patterns must be normalized."""
    histories = defaultdict(list)
    for list_name, verdict, pattern, action, effective_at, expires_at in events:
        histories[pattern, verdict, list_name].append(
            (effective_at, action == "remove", expires_at or float("inf"))
        )
    results = Counter()
    for page_id, url, fetched_at in captures:
        parts, active_entries = urlsplit(url or ""), []
        for (pattern, verdict, list_name), history in histories.items():
            domain, *path = pattern.split("/")
            is_match = (
                f".{parts.hostname}".endswith(f".{domain}")
                and parts.path.split("/")[1 : len(path) + 1] == path
            )
            prior_events = [
                event
                for event in history
                if fetched_at is not None and event[0] <= fetched_at
            ]
            if (
                is_match
                and prior_events
                and not max(prior_events)[1]
                and fetched_at < max(prior_events)[2]
            ):
                active_entries.append(
                    (
                        domain.count("."),
                        len(path),
                        verdict == "block",
                        list_name,
                        pattern,
                    )
                )
        results[
            page_id,
            len(active_entries),
            *max(active_entries, default=(0, 0, False, None, None))[2:],
        ] += 1
    return results


def collect_results(df) -> Counter:
    return Counter(
        map(
            tuple,
            df.select(
                "page_id", "active_entries", "blocked", "list_name", "pattern"
            ).collect(),
        )
    )


def test_normalizes_urls(spark):
    cases = {
        " HTTPS://user:pw@WWW.Example.COM.:8080//A/b/?q=/x#y": "www.example.com/A/b",
        "example.org": "example.org",
        "//example.org?next=//other.test": "example.org",
        "http://[2001:DB8::1]:80/x": "[2001:db8::1]/x",
        "file:///etc": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", normalize_url("url")).collect()) == cases


def test_builds_validity_intervals_from_events(spark):
    history = [
        ("remove", 5, None),
        ("add", 10, 25),
        ("add", 20, None),
        ("remove", 30, None),
        ("add", 40, 45),
    ]
    history += [
        ("add", 40, 50),
        ("add", 60, None),
        ("remove", 60, None),
        ("add", 65, 65),
        (" ADD", 70, None),
    ]
    history += [("remove", None, None), ("pause", 80, None), (None, 90, None)]
    events = [(None, "block", "Bad.example/", *event) for event in history] + [
        ("x", "block", None, "add", 1, None)
    ]
    intervals_df = build_validity_intervals(
        spark.createDataFrame(events, EVENTS_SCHEMA)
    )
    epoch_seconds_df = intervals_df.select(
        "pattern", unix_seconds("valid_from"), unix_seconds("valid_to")
    )
    assert sorted(epoch_seconds_df.collect()) == [
        ("bad.example", 10, 30),
        ("bad.example", 40, 50),
        ("bad.example", 70, None),
    ]


def test_filter_matches_brute_force_event_replay(spark, as_if_large):
    rng = random.Random(1)
    hosts = ["a.test", "w.a.test", "x.w.a.test", "wa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r"]
    events = [
        (
            rng.choice("lm"),
            rng.choice(["block", "block", "allow"]),
            rng.choice(hosts[:2]) + rng.choice(paths[:3]),
            rng.choice(["add", "remove"]),
            rng.randint(1, 20),
            rng.choice([None, rng.randint(1, 25)]),
        )
        for _ in range(80)
    ]
    captures = [
        (n, f"http://{rng.choice(hosts)}{rng.choice(paths)}", rng.randint(0, 26))
        for n in range(400)
    ]
    captures += [captures[0]] * 30 + [
        (None, "http://a.test", 9),
        (1, None, 9),
        (2, "", 9),
        (3, "http://a.test", None),
    ]
    captures += [(4, f"http://{'y.' * 20_000}w.a.test{'/p' * 20_000}", 12)]
    name_collision_df = spark.createDataFrame(captures, CAPTURES_SCHEMA).withColumns(
        {"pattern": lit(1), "address": lit(1)}
    )
    assert collect_results(
        filter_captures(name_collision_df, spark.createDataFrame(events, EVENTS_SCHEMA))
    ) == brute_force(captures, events)


def test_empty_tables(spark):
    captures_df = spark.createDataFrame([(1, "http://a.test", 5)], CAPTURES_SCHEMA)
    events_df = spark.createDataFrame(
        [("l", "block", "a.test", "add", 1, None)], EVENTS_SCHEMA
    )
    assert collect_results(filter_captures(captures_df, events_df.limit(0))) == {
        (1, 0, False, None, None): 1
    }
    assert not collect_results(filter_captures(captures_df.limit(0), events_df))
