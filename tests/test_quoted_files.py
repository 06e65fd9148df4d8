"""Tests for reading and writing clean stats as quoted TSV, including third-party files. All test data is synthetic."""

import csv
import io

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tagtide import schemas
from tagtide.sources.text_files import (
    read_clean_stats,
    read_quoted_stats,
    write_clean_stats,
)
from tests.support import assert_rows_equal, create_df, settings, write_lines

HEADER = "\t".join(schemas.YEARLY_STATS.names)
TAGS = [
    "a\tb",
    "a\\tb",
    "a\nb",
    "a\rb",
    "a\r\nb",
    "\n\n",
    "\r",
    '"',
    '""',
    'q"r',
    '"\n"\n"',
    "\\",
    '\\"',
    "\x00",
]
TAGS += [
    "a\x00",
    "",
    " a ",
    "null",
    "#",
    "é🧩",
    "\ufeff",
    "x\n2020\ty\t1\t1\t1\t1\t1\t1\t1\nz",
    f"\n{HEADER}\n",
]
ROWS = [
    (year, tag, 10, 2**63 - 1, None, -1, 1e-6, None, 123456789.125)
    for year in (2019, 2020)
    for tag in TAGS
]

# Use input splits small enough that most records span split boundaries.
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.openCostInBytes": "0",
}


def test_tags_round_trip_with_minimal_quoting(spark, tmp_path):
    write_clean_stats(
        create_df(spark, ROWS, schemas.YEARLY_STATS).repartition(2),
        str(tmp_path / "clean"),
    )

    def quote_if_needed(tag):
        return '"' + tag.replace('"', '""') + '"' if set(tag) & set('"\t\n\r') else tag

    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_rows_equal(
            read_quoted_stats(spark, str(tmp_path / "clean")),
            [(*row, quote_if_needed(row[1])) for row in ROWS],
        )
    files = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in (tmp_path / "clean").glob("part-*")
    )
    records = (
        record for file in files for record in csv.DictReader(file, delimiter="\t")
    )
    assert sorted(record["tag"] for record in records) == sorted(TAGS * 2)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_reads_tsv_written_by_pandas(spark, tmp_path, quoting):
    stats_pdf = pd.DataFrame(ROWS, columns=schemas.YEARLY_STATS.names).astype(
        {"count": float}
    )
    path = str(tmp_path / "a.tsv")
    stats_pdf.to_csv(
        path,
        sep="\t",
        index=False,
        quoting=quoting,
        lineterminator="\r\n",
        encoding="utf-8-sig",
    )
    assert_rows_equal(read_clean_stats(spark, path), ROWS)


def test_non_finite_averages_are_read_back_as_null(spark, tmp_path):
    row = (2020, "a", 1, 0, 0, 0, float("nan"), float("inf"), float("-inf"))
    write_clean_stats(
        create_df(spark, [row], schemas.YEARLY_STATS), str(tmp_path / "clean")
    )
    assert_rows_equal(
        read_clean_stats(spark, str(tmp_path / "clean")), [(*row[:6], None, None, None)]
    )


@pytest.mark.parametrize(
    "line",
    [
        "2020\ta\t1",
        "2020\ta\tten\t\t\t\t\t\t",
        '2020\ta""\t1\t\t\t\t\t\t',
        '2020\t"a\t1',
    ],
)
def test_read_raises_on_malformed_record(spark, tmp_path, line):
    with pytest.raises(
        (PySparkException, ValueError), match="malformed|no number|inside a quoted"
    ):
        read_clean_stats(
            spark, write_lines(tmp_path / "a.tsv", [HEADER, line])
        ).collect()
