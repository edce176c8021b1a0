"""URL filter tests. All hosts and filter lists are synthetic."""

import random
import re
from datetime import datetime, timedelta

from almoner.llm.url_filter import ACTIONS, drop_blocked, classify_captures
from almoner.operators.frames import create_small_df
from tests.llm.support import make_corpus_df, check_and_drop_conflicting_columns
from tests.support import to_multiset, index_by_key

# The test session's time zone has a daylight saving transition on this date.
START = datetime(2025, 3, 30)


def at(hour):
    return None if hour is None else START + timedelta(hours=hour)


def make_captures_df(spark, rows):
    timestamped_rows = [(page_id, url, at(hour)) for page_id, url, hour in rows]
    return make_corpus_df(
        spark, timestamped_rows, "page_id bigint, url string, fetched_at timestamp_ntz"
    )


def entries(spark, rows):
    schema = "list_name string, host string, path string, action string, effective_at timestamp_ntz"
    return create_small_df(
        spark,
        [(*row[:4], *map(at, row[4:])) for row in rows],
        f"{schema}, expires_at timestamp_ntz",
    )


def test_classifies_captures_using_entries_effective_at_fetch_time(spark):
    changelog = [
        ("spam", "Bad.Example.", None, "block", 3, None),
        ("spam", "bad.example", "", "remove", 20, None),
        ("spam", "bad.example", "/", "block", 30, 40),
        (None, "ok.bad.example", None, "allow", None, None),
        ("spam", "site.example", "/ads", "allow", 0, None),
        *[("spam", "site.example", "/ads/", "block", 0, None)] * 2,
        ("spam", None, None, "block", 0, None),
        ("spam", "example", None, None, 0, None),
    ]
    verdict_by_hour = {
        2: "unlisted",
        3: "block",
        19: "block",
        20: "unlisted",
        39: "block",
        40: "unlisted",
        None: "undated",
    }
    verdict_by_url = {
        "HTTPS://user:pw@WWW.BAD.example.:8080/x?q#f": "block",
        "http://notbad.example/?u=http://bad.example": "unlisted",
        "http://bad.example@site.example/": "unlisted",
        "http://bad.example\\@site.example/": "block",
        "http://%42ad%2eexample": "block",
        "ht\ttp://ba\nd.exa\rmple/": "block",
        "http://www．bad。example｡/": "block",
        " http://site.example/ads \n": "block",
        "http://site.example\\ads": "block",
        "http://a.ok.bad.example": "allow",
        "http://site.example/ads?x": "block",
        "http://site.example/x/..//%61ds/./" + "deep/" * 3000: "block",
        "http://site.example/adsense/%zz": "unlisted",
        "http://[::1]:80/ads": "unlisted",
        **dict.fromkeys([None, "", "bad.example", "http:///ads"], "malformed"),
    }
    cases = [
        *(("http://bad.example", hour, v) for hour, v in verdict_by_hour.items()),
        *((u, 5, v) for u, v in verdict_by_url.items()),
    ]
    captures_df = make_captures_df(
        spark, [(None, url, hour) for url, hour, _ in cases * 2]
    )

    classified_df = classify_captures(captures_df, entries(spark, changelog))
    assert to_multiset(
        classified_df.select("url", "fetched_at", "verdict")
    ) == to_multiset((u, at(hour), v) for u, hour, v in cases * 2)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        classified_df._jdf.queryExecution().toString(),
    )
    expected_rows = [
        (None, url, at(hour))
        for url, hour, verdict in cases * 2
        if verdict in ("allow", "unlisted")
    ]
    assert to_multiset(
        check_and_drop_conflicting_columns(
            drop_blocked(captures_df, entries(spark, changelog))
        )
    ) == to_multiset(expected_rows)


def test_verdicts_match_changelog_replay(spark):
    rng = random.Random(9)
    hosts = ["hot.example"] * 4 + ["a.hot.example", "b.example"]
    paths = ["", "", "/x", "/x/y"]
    changelog = [
        (
            *map(rng.choice, ("mn", hosts, paths, ACTIONS)),
            effective_at,
            effective_at + rng.randint(-1, 30),
        )
        for effective_at in rng.choices(range(200), k=250)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(220)) for _ in range(1500)
    ]

    def get_expected_verdict(host, path, hour):
        latest_actions = {}
        for list_name, host_suffix, path_prefix, action, _, expires_at in sorted(
            (entry for entry in changelog if entry[4] <= hour),
            key=lambda e: (e[4], -ACTIONS.index(e[3]), e[5]),
        ):
            if f".{host}".endswith(f".{host_suffix}") and f"{path}/".startswith(
                f"{path_prefix}/"
            ):
                latest_actions[len(host_suffix), len(path_prefix), list_name] = (
                    action if hour < expires_at else "remove"
                )
        active_rules = [
            (*rule[:2], action)
            for rule, action in latest_actions.items()
            if action != "remove"
        ]
        return max(active_rules)[2] if active_rules else "unlisted"

    captures_df = make_captures_df(
        spark,
        [
            (page_id, f"http://{host}{path}", hour)
            for page_id, (host, path, hour) in enumerate(captures)
        ],
    )
    verdicts = index_by_key(
        classify_captures(captures_df, entries(spark, changelog)), "page_id", "verdict"
    )
    assert verdicts == {
        page_id: get_expected_verdict(*capture)
        for page_id, capture in enumerate(captures)
    }


def test_handles_empty_filter_lists_and_empty_captures(spark):
    one_capture = [(1, "http://a.example", 1)]
    one_entry = [("spam", "a.example", None, "block", 0, None)]
    assert (
        classify_captures(make_captures_df(spark, one_capture), entries(spark, []))
        .first()
        .kept
    )
    assert classify_captures(
        make_captures_df(spark, []), entries(spark, one_entry)
    ).isEmpty()
