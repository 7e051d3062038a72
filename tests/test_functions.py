"""Edge case tests for column expressions. The malformed JSON inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from repotide.functions.commits import (
    SiteCommitter,
    file_extension,
    identity_key,
    pushed_from_site,
    repo_key,
    status_indicators,
)
from repotide.functions.json_values import with_json
from repotide.functions.times import hour_bucket, hour_to_timestamp, utc_day, week_start
from tests.support.compare import collect_sorted_rows
from tests.support.tables import commit, make_df


def assert_maps(spark, column_fn, cases, input_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    assert (
        dict(
            collect_sorted_rows(
                input_df.select("value", column_fn(F.col("value")).alias("result"))
            )
        )
        == cases
    )


def assert_parses(spark, schema, cases):
    bodies_df = spark.createDataFrame([(body,) for body in cases], "body string")
    assert dict(collect_sorted_rows(with_json(bodies_df, schema))) == cases


def test_file_extension(spark):
    known = {"x.tar.gz": "gz", ".gitignore": "gitignore", "a/b.mp3": "mp3"}
    unknown = [
        None,
        "",
        "Makefile",
        "README.MD",
        "core.c++",
        "v1.2/CHANGES",
        "a.",
        "a.py\n",
    ]
    assert_maps(spark, file_extension, known | dict.fromkeys(unknown, "unknown"))


def test_repo_key(spark):
    cases = {
        "https://forge.example/repos/Acme/app/commits/1": "Acme/app",
        "https://forge.example/repos/myrepos/x/commits/1": "myrepos/x",
        "repos//": "/",
        "https://forge.example/repos/acme": None,
        None: None,
    }
    assert_maps(spark, repo_key, cases)


def test_status_indicators(spark):
    counted = {"added": (1, 0, 0), "removed": (0, 1, 0), "modified": (0, 0, 1)}
    ignored = dict.fromkeys(["renamed", "Added", None], (0, 0, 0))
    assert_maps(
        spark, lambda status: F.struct(*status_indicators(status)), counted | ignored
    )


def test_identity_key_only_lowercases_ascii_and_trims_spaces(spark):
    cases = {
        " Ann@A.example ": "ann@a.example",
        "ÉMILE\t": "Émile\t",
        "  ": None,
        None: None,
    }
    assert_maps(spark, identity_key, cases)


def test_site_commits_match_name_and_email_exactly(spark):
    site = SiteCommitter("Forge", "web@forge.example")
    committers = [
        (site.name, site.email),
        ("forge", site.email),
        (site.name, None),
        ("a", "b"),
    ]
    commits_df = make_df(
        spark,
        "commits",
        [commit(n, by=committer) for n, committer in enumerate(committers)],
    )
    result_df = commits_df.select("record_id", pushed_from_site(site))
    assert collect_sorted_rows(result_df) == [
        (0, True),
        (1, False),
        (2, False),
        (3, False),
    ]


def test_hour_and_week_buckets_use_utc(spark):
    def build_time_buckets(timestamp):
        return F.struct(hour_bucket(timestamp), week_start(utc_day(timestamp)))

    cases = {
        datetime(2024, 3, 11, tzinfo=UTC): ("2024-03-11 00", date(2024, 3, 11)),
        datetime(2024, 3, 10, 23, 59, 59, 999999, UTC): (
            "2024-03-10 23",
            date(2024, 3, 4),
        ),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): (
            "1969-12-31 23",
            date(1969, 12, 29),
        ),
    }
    assert_maps(spark, build_time_buckets, cases, "timestamp")


def test_hour_to_timestamp_returns_null_for_invalid_keys(spark):
    invalid_keys = [
        "2024-03-01 24",
        "2023-02-29 09",
        "2024-3-1 9",
        " 2024-03-01 09",
        "",
        None,
    ]
    valid_cases = {"2024-02-29 23": datetime(2024, 2, 29, 23, tzinfo=UTC)}
    assert_maps(spark, hour_to_timestamp, valid_cases | dict.fromkeys(invalid_keys))


def test_body_must_be_exactly_one_json_object(spark):
    malformed_bodies = [
        *(
            None,
            "",
            "null",
            "7",
            '"a"',
            '[{"a":"x"}]',
            '{"a":"x"',
            '{"a":"x"} y',
            '{"a":"x"},{}',
        ),
        *(
            "{'a':'x'}",
            '{"a":"x",}',
            '{"b":NaN}',
            '{"b":01}',
            '{"b":"\n"}',
            '{"b":"\\x"}',
        ),
        *('{"a":"x"}]}', '{}],"b":[{}', '{"a":"x"} // note'),
    ]
    valid_cases = {
        ' {\n"a" : "x"}\r\n': ("x",),
        "{}": (None,),
        '{"A":"x","\\u0061":"\\u00e9"}': ("é",),
    }
    assert_parses(spark, "a string", valid_cases | dict.fromkeys(malformed_bodies))


def test_json_type_mismatches_parse_as_null(spark):
    values = [
        "7",
        "true",
        "[x]",
        '"q"',
        "",
        7,
        -(2**31) - 1,
        7.0,
        True,
        None,
        [],
        {"text": "x"},
    ]
    cases = {
        json.dumps({"text": value, "id": value, "number": value, "flag": value}): (
            value if isinstance(value, str) else None,
            value if isinstance(value, str) else None,
            7 if repr(value) == "7" else None,
            True if value is True else None,
        )
        for value in values
    }
    assert_parses(spark, "text string, id string, number int, flag boolean", cases)
    assert_parses(
        spark, "text string", {body: fields[:1] for body, fields in cases.items()}
    )


def test_invalid_array_element_does_not_affect_other_elements_or_later_fields(spark):
    body = '{"items":[{"sha":"a"},5,{"sha":5},null,[{}]],"at":"2024-03-01T09:30:00Z"}'
    expected_items = (("a",), None, (None,), None, None)
    cases = {body: (expected_items, datetime(2024, 3, 1, 9, 30, tzinfo=UTC))}
    assert_parses(spark, "items array<struct<sha: string>>, at timestamp", cases)
