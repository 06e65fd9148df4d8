"""End-to-end tests of the dump-to-ranking jobs on text files. The dump and malformed lines are synthetic."""

import json
import logging
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from tagtide import schemas
from tagtide.cli import main
from tagtide.operators.cleaning import clean_raw_stats
from tagtide.plans import chain, loads, steps
from tagtide.sources import text_files
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    create_events_df,
    create_df,
    collect_rows,
    settings,
    write_lines,
    read_output_lines,
)


def make_post_xml(post_id, date, tags, kind=1, **metrics):
    metric_attrs = "".join(f' {name}="{value}"' for name, value in metrics.items())
    return f'  <row Id="{post_id}" PostTypeId="{kind}" CreationDate="{date}"{metric_attrs} Tags="{tags}" />'


DUMP_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    make_post_xml(
        1,
        "2020-03-01T10:00:00.000",
        "&lt;Python&gt;&lt;pandas&gt;",
        Score=5,
        ViewCount=100,
        AnswerCount=2,
    ),
    make_post_xml(2, "2020-03-01T11:00:00.000", "|python|", kind=2, Score=9),
    make_post_xml(
        3,
        "2020-07-04T00:00:00.000",
        "|python|c#|",
        Score=-2,
        ViewCount=51,
        AnswerCount=1,
    ),
    make_post_xml("x", "2021-01-01T00:00:00.000", "Vue.js"),
    make_post_xml(
        5,
        "2021-02-01T00:00:00.000",
        "|java|java|",
        Score=1.5,
        ViewCount=7,
        AnswerCount=1,
    ),
    make_post_xml(6, "202", "|java|"),
    make_post_xml(7, "2021-05-01T00:00:00.000", ""),
    make_post_xml(8, "2021-06-01T00:00:00.000", "machine learning", ViewCount=3),
    "</posts>",
]

EXPECTED_TOP_TAGS = [
    (2020, 1, "python", 2, 151, 3, 3),
    (2020, 2, "pandas", 1, 100, 5, 2),
    (2021, 1, "java", 2, 14, 0, 2),
    (2021, 2, "machine learning", 1, 3, 0, 0),
]


@pytest.fixture
def dump(tmp_path):
    return write_lines(tmp_path / "dump.xml", DUMP_LINES)


def make_stats_line(year, tag, count, views=1):
    return f"{year}\t{tag}\t{count}\t{views}\t2\t3\t0.5\t0.25\t1e1"


def test_jobs_chain_through_text_files(spark, tmp_path, dump):
    assert chain.extract_events(spark, dump, str(tmp_path / "out")).count() == 8
    assert sorted(read_output_lines(tmp_path / "out" / "events")) == [
        "c# 2020 3 -2 1 51",
        "java 2021 5 0 1 7",
        "java 2021 5 0 1 7",
        "pandas 2020 1 5 2 100",
        "python 2020 1 5 2 100",
        "python 2020 3 -2 1 51",
        "vue.js 2021 0 0 0 0",
    ]
    assert [
        json.loads(line)["tag"]
        for line in read_output_lines(tmp_path / "out" / "quarantine")
    ] == ["machine learning"]

    chain.aggregate_events(
        spark, str(tmp_path / "out" / "events"), str(tmp_path / "stats")
    )
    assert sorted(read_output_lines(tmp_path / "stats")) == [
        "2020\tc#\t1\t51\t-2\t1\t51.000000\t-2.000000\t1.000000",
        "2020\tpandas\t1\t100\t5\t2\t100.000000\t5.000000\t2.000000",
        "2020\tpython\t2\t151\t3\t3\t75.500000\t1.500000\t1.500000",
        "2021\tjava\t2\t14\t0\t2\t7.000000\t0.000000\t1.000000",
        "2021\tvue.js\t1\t0\t0\t0\t0.000000\t0.000000\t0.000000",
    ]

    main(["rank-stats", str(tmp_path / "stats"), str(tmp_path / "top"), "--k", "2"])
    assert read_output_lines(tmp_path / "top") == [
        "2020\t1\tpython\t2\t151\t3\t3",
        "2020\t2\tpandas\t1\t100\t5\t2",
        "2021\t1\tjava\t2\t14\t0\t2",
        "2021\t2\tvue.js\t1\t0\t0\t0",
    ]


def test_ranking_breaks_ties_by_views_and_then_by_tag(spark, tmp_path):
    lines = [
        make_stats_line(2020, *entry)
        for entry in [("b", 5, 10), ("a", 5, 10), ("c", 5, 20), ("d", 9, 1)]
    ]
    truncated_lines = ["2020\te\t99\t1\t1\t1\t1\t1", "2020\tf\t99\t1\t1\t1\t1\t1\t"]
    path = write_lines(tmp_path / "stats.tsv", lines + truncated_lines)
    top_df = chain.rank_stats(spark, path, str(tmp_path / "three"), k=3)
    assert_rows_equal(top_df.select("rank", "tag"), [(1, "d"), (2, "c"), (3, "a")])
    assert chain.rank_stats(spark, path, str(tmp_path / "none"), k=-1).isEmpty()


def test_cleaning_keeps_valid_rows_and_is_idempotent(spark, tmp_path, caplog):
    valid = [(2008, "a", 10), (2024, ' "b" ', "12.0", "oops")]
    invalid = [
        (2007, "c", 50),
        (2025, "d", 50),
        (2020, "e", 9),
        ("x", "f", 50),
        (2020, "", 50),
        (2020, "g", 10.5),
    ]
    path = write_lines(
        tmp_path / "stats.tsv",
        [make_stats_line(*entry) for entry in [*valid, *invalid, (2020, "null", 50)]],
    )
    expected = [
        (2008, "a", 10, 1, 2, 3, 0.5, 0.25, 10.0),
        (2024, ' "b" ', 12, None, 2, 3, 0.5, 0.25, 10.0),
    ]

    with caplog.at_level(logging.INFO, "tagtide"):
        assert_rows_equal(
            chain.clean_stats(spark, path, str(tmp_path / "once")), expected
        )
    assert "Kept 2 rows" in caplog.text and "[2008, 2024]" in caplog.text
    assert json.loads((tmp_path / "once" / "_report.json").read_text()) == {
        "n_rows": 2,
        "first_years": [2008, 2024],
    }
    assert read_output_lines(tmp_path / "once") == [
        "\t".join(schemas.YEARLY_STATS.names),
        "2008\ta\t10\t1\t2\t3\t0.5\t0.25\t10.0",
        '2024\t" ""b"" "\t12\t\t2\t3\t0.5\t0.25\t10.0',
    ]
    assert_rows_equal(
        text_files.read_clean_stats(spark, str(tmp_path / "once")), expected
    )
    assert_rows_equal(
        chain.clean_stats(spark, str(tmp_path / "once"), str(tmp_path / "twice")),
        expected,
    )

    lenient_df = clean_raw_stats(
        text_files.read_yearly_raw(spark, path), 2020, 2025, 9, missing_tags=()
    )
    assert_rows_equal(
        lenient_df.select("tag"), [(' "b" ',), ("d",), ("e",), ("",), ("null",)]
    )


def test_resumed_run_skips_completed_steps_and_reruns_partial_steps(
    spark, tmp_path, dump
):
    output_dir = tmp_path / "out"

    def interrupt_stats_write(df, path):
        if "avg_views" not in df.columns:
            return df.write.parquet(path)
        df.limit(1).write.parquet(path)
        raise KeyboardInterrupt

    with mock.patch.object(
        steps, "write_parquet", interrupt_stats_write
    ), pytest.raises(KeyboardInterrupt):
        chain.rank_dump(spark, dump, str(output_dir), k=2)
    mtimes_before = get_data_file_mtimes(output_dir / "tag_events")
    assert mtimes_before and not (output_dir / "yearly_stats").exists()

    assert_rows_equal(
        chain.rank_dump(spark, dump, str(output_dir), k=2), EXPECTED_TOP_TAGS
    )
    assert get_data_file_mtimes(output_dir / "tag_events") == mtimes_before
    assert spark.read.parquet(str(output_dir / "yearly_stats")).count() == 6
    with pytest.raises(ValueError, match="other settings"):
        chain.rank_dump(spark, dump, str(output_dir), k=3)


@pytest.mark.parametrize("job", [chain.rank_dump, chain.summarize_dump])
def test_rerun_accepts_equivalent_path_and_rejects_modified_input(
    spark, tmp_path, dump, job
):
    first_run_rows = collect_rows(job(spark, dump, str(tmp_path / "out")))
    assert_rows_equal(
        job(spark, f"file://{dump}", str(tmp_path / "out")), first_run_rows
    )
    write_lines(tmp_path / "dump.xml", DUMP_LINES[:4])
    with pytest.raises(ValueError, match="other input files"):
        job(spark, dump, str(tmp_path / "out"))


def test_export_text_flag_writes_each_step_as_text(spark, tmp_path, dump):
    main(["rank-dump", dump, str(tmp_path), "--k", "2", "--export-text"])
    assert len(read_output_lines(tmp_path / "tag_events_text" / "events")) == 7
    assert len(read_output_lines(tmp_path / "yearly_stats_text")) == 6
    assert read_output_lines(tmp_path / "top_tags_text") == [
        "\t".join(map(str, row)) for row in EXPECTED_TOP_TAGS
    ]


def test_summaries_use_cleaned_counts_as_denominator(spark, tmp_path, dump):
    summary_df = chain.summarize_dump(
        spark, dump, str(tmp_path / "out"), year_min=2021, min_count=2
    )
    assert_rows_equal(summary_df, [("java", 2021, 2021, 1.0, 1.0, 0.0, 0.0, 2021, 1.0)])
    assert read_output_lines(tmp_path / "out" / "yearly_clean")[1:] == [
        "2021\tjava\t2\t14\t0\t2\t7.0\t0.0\t1.0"
    ]


def test_every_event_line_is_either_loaded_or_quarantined(spark, tmp_path):
    lines = [
        "go 2020 1 3 2 9 extra",
        "go 2020 1 3 2",
        "",
        "a b 2020 1 1 1",
        "Go\t2021 x 1.5  2 9",
    ]
    path = write_lines(tmp_path / "events.txt", lines)
    events_df = loads.load_event_lines(spark, path, str(tmp_path / "out"))
    assert_rows_equal(
        events_df, [(1, "go", 2020, 1, 3, 2, 9), (5, "Go", 2021, None, 0, 2, 9)]
    )
    assert (tmp_path / "out" / "events" / "year=2021").is_dir()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")),
        [
            (2, "go 2020 1 3 2", "too_few_fields"),
            (3, "", "too_few_fields"),
            (4, "a b 2020 1 1 1", "bad_year"),
        ],
    )


def test_text_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    write_lines(tmp_path / "in" / "a.txt", map(str, range(1, 301)))
    write_lines(tmp_path / "in" / "b.txt", map(str, range(301, 2001)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered_lines = collect_rows(
            text_files.read_numbered_lines(spark, str(tmp_path / "in"))
        )
    assert sorted(numbered_lines) == [
        (number, str(number)) for number in range(1, 2001)
    ]


def test_writers_reject_or_escape_delimiters_and_do_not_overwrite(spark, tmp_path):
    with pytest.raises(PySparkException, match="cannot hold the tag"):
        text_files.write_tag_events(
            create_events_df(spark, [("a b", 2020, 1, 0, 0, 0)]),
            str(tmp_path / "events"),
        )

    stats_df = create_df(
        spark, [(2020, "a\tb", 1, None, 0, 0, None, 0.0, 0.0)], schemas.YEARLY_STATS
    )
    text_files.write_yearly_stats(stats_df, str(tmp_path / "stats"))
    assert read_output_lines(tmp_path / "stats") == [
        "2020\ta\\tb\t1\t\t0\t0\t\t0.000000\t0.000000"
    ]
    with pytest.raises(PySparkException, match="already exists"):
        text_files.write_yearly_stats(stats_df, str(tmp_path / "stats"))
