"""Generate a small dataset of edge-case rows.

All data is synthetic, and much of it is intentionally malformed.
"""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tagtide import presets
from tagtide.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import make_event_rows, write_rows

COMMON_TAGS = [
    "python",
    "java",
    "c#",
    "pandas",
    "tensorflow",
    "pytorch",
    "llm",
    "reactjs",
    "vue.js",
    "ios",
]
EDGE_CASE_TAGS = [
    "null",
    "n/a",
    "404",
    "two words",
    "r&d",
    "a,b",
    '"quoted',
    "ｚｅｎ",
    "🧩",
    "x" * 300,
    "",
]

NUMBER_TEXTS = [
    "0",
    "7",
    "12",
    "-3",
    "+5",
    "007",
    " 42 ",
    "\t9",
    "\x7f9",
    "1.5",
    "12.0",
    "1e2",
    "0x10",
    "1_000",
]
NUMBER_TEXTS += [
    "",
    "-",
    "oops",
    "NaN",
    "Infinity",
    "1d",
    "٣",
    "9223372036854775808",
    "4000000000",
]

DATE_TEXTS = [
    "2020-03-01T10:00:00.000",
    "2020-12-31T23:59:59.999",
    "2021-02-30",
    "2021-11-05",
    "2024-01-01",
]
DATE_TEXTS += [
    "2020-13-01",
    "0000-01-01",
    "9999",
    "20201",
    "202",
    "",
    " 2020-01-01",
    "abcd-01",
    "２０２０-01",
    None,
]

TAG_TEXTS = [
    "&lt;python&gt;&lt;pandas&gt;",
    "|python|java|",
    "Python",
    "|java|java|",
    "&lt;C#&gt;&lt; llm &gt;",
]
TAG_TEXTS += [
    "|null|n/a|",
    "< a ><><b>",
    "<a>|b",
    "a>b<c",
    "<<a>",
    "<a",
    "< >",
    "r&amp;d",
    "&amp;lt;a&amp;gt;",
]
TAG_TEXTS += [
    "\t Vue.js ",
    "two words",
    "|in\tside|ÉCOLE|",
    "\xa0nbsp\xa0",
    "&LT;x&GT;",
    "|",
    " ",
    "",
    None,
]


def write_edge_case_data(data_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        "dump_lines": _number_lines(
            _dump_lines(rng) + _post_lines_with_owners(random.Random(8))
        ),
        "posts": [
            (post_id, *_random_post_attributes(rng)) for post_id in range(1, 300)
        ],
        "post_updates": _post_updates(rng),
        "tag_event_lines": _number_lines(_event_lines(rng)),
        "tag_events": _tag_events(rng),
        "yearly_stat_lines": _number_lines(_stat_lines(rng)),
        "yearly_clean": _yearly_clean(rng),
        "cohort_tags": _cohort_tags(),
        "tag_synonyms": _tag_synonyms(rng),
    }
    for name, rows in tables.items():
        write_rows(Path(table_path(str(data_dir), name)), rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def write_empty_data(data_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(Path(table_path(str(data_dir), name)), [], schema)
    return str(data_dir)


def _number_lines(lines: list[str]) -> list[tuple]:
    return [(3 * index, line) for index, line in enumerate(lines)]


def _choose_mostly_valid(rng: random.Random, choices: list) -> str | None:
    """Pick a random value, favoring the well-formed entries at the start of ``choices``."""
    return rng.choice(choices[:4] if rng.random() < 0.6 else choices)


def _random_post_attributes(rng: random.Random) -> tuple:
    post_type = _choose_mostly_valid(
        rng, ["1", "1", "1", "1", "2", "01", " 1", "", None]
    )
    metrics = (_choose_mostly_valid(rng, [*NUMBER_TEXTS, None]) for _ in range(3))
    return (
        post_type,
        _choose_mostly_valid(rng, DATE_TEXTS),
        *metrics,
        _choose_mostly_valid(rng, TAG_TEXTS),
    )


def _dump_lines(rng: random.Random) -> list[str]:
    attribute_names = (
        "Id",
        "PostTypeId",
        "CreationDate",
        "Score",
        "AnswerCount",
        "ViewCount",
        "Tags",
    )
    noise_attributes = [
        'ParentId="9"',
        'OldScore="99"',
        "Tags='|single|'",
        'tags="|lower|"',
        'Body="a Score="',
        'Score="1"',
    ]
    lines = [
        '<?xml version="1.0"?>',
        "<posts>",
        "",
        '<!-- <row Id="1" /> -->',
        "<row",
        '<ROW Id="1" />',
    ]
    for _ in range(600):
        values = (
            _choose_mostly_valid(rng, [*NUMBER_TEXTS, None]),
            *_random_post_attributes(rng),
        )
        attributes = [
            f'{name}="{value}"'
            for name, value in zip(attribute_names, values)
            if value is not None
        ]
        attributes.append(rng.choice(noise_attributes))
        rng.shuffle(attributes)
        line = (
            rng.choice(["  <row ", "\x01\t<row\x0b", "<rows "])
            + rng.choice(" \t").join(attributes)
            + " />"
        )
        lines.append(
            rng.choices(
                [line, line[: rng.randrange(len(line))], line + lines[-1]], [18, 1, 1]
            )[0]
        )
    timestamps = [
        "2020-03-01T11:00:00.000",
        "2021-01-01T12:00:00",
        "2020-02-30T00:00:00",
        "2020-03-01T24:00:00",
        "2019",
    ]
    answers = zip(["0", "7", "7", "7", "12", "oops"], [*timestamps, timestamps[0]])
    lines += [
        f'<row Id="1" PostTypeId="2" ParentId="{parent_id}" CreationDate="{created_at}" />'
        for parent_id, created_at in answers
    ]
    return [*lines, *lines[-20:], "</posts>"]


def _post_lines_with_owners(rng: random.Random) -> list[str]:
    """Generate question and answer lines for a small set of users, including duplicate post IDs."""
    return [
        f'<row Id="{rng.randrange(100, 300)}" PostTypeId="{rng.choice("12")}" ParentId="{rng.randrange(100, 200)}"'
        f' OwnerUserId="{_choose_mostly_valid(rng, NUMBER_TEXTS)}" CreationDate="{rng.randrange(2016, 2024)}"'
        f' Tags="{"|".join(rng.choices(COMMON_TAGS, k=2))}" />'
        for _ in range(300)
    ]


def _tag_synonyms(rng: random.Random) -> list[tuple]:
    tags = [None, *COMMON_TAGS, *EDGE_CASE_TAGS, *(f"rare-{i}" for i in range(30))]
    dates = [None, date(2020, 1, 1), date(2021, 1, 1)]
    return [
        (synonym_id, rng.choice(tags), rng.choice(tags), rng.choice(dates))
        for synonym_id in range(110)
    ]


def _post_updates(rng: random.Random) -> list[tuple]:
    midnight = datetime(2025, 5, 1, tzinfo=timezone.utc)
    timestamps = [
        midnight + timedelta(days=day, microseconds=offset)
        for day in range(-9, 9, 2)
        for offset in (-1, 0)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, tzinfo=timezone.utc))
    post_ids = [rng.choice([5, rng.randrange(200, 360)]) for _ in range(600)]
    updates = [
        (
            update_id,
            post_id,
            rng.choice(timestamps),
            rng.random() < 0.2,
            *_random_post_attributes(rng),
        )
        for update_id, post_id in enumerate(post_ids)
    ]
    updates += rng.choices(updates, k=100)
    rng.shuffle(updates)
    return updates


def _event_lines(rng: random.Random) -> list[str]:
    lines = ["", " \t", "tag year id score answers views"]
    for _ in range(500):
        year = _choose_mostly_valid(
            rng,
            [
                "2019",
                "2020",
                "2020",
                "2021",
                "+2020",
                "-5",
                "2020.0",
                "4000000000",
                "x",
            ],
        )
        fields = [
            rng.choice(
                [*COMMON_TAGS, *EDGE_CASE_TAGS, "Python", f"rare-{rng.randrange(30)}"]
            ),
            year,
        ]
        fields += [
            _choose_mostly_valid(rng, NUMBER_TEXTS)
            for _ in range(rng.choice([3, 4, 4, 4, 4, 6]))
        ]
        line = rng.choice([" ", "\t", " \x0b "]).join(fields)
        lines.append(rng.choice(["", " ", "\x01"]) + line + rng.choice(["", " \x02"]))
    return lines + lines[-30:]


def _stat_lines(rng: random.Random) -> list[str]:
    lines = ["", "\t" * 8, "year\ttag\tcount\tviews\tscore\tanswers\ta\tb\tc"]
    counts = [
        "10",
        "10",
        "25",
        "9",
        "10.5",
        "1.0e1",
        "150e-1",
        "12.",
        ".5e2",
        "1e30",
        *NUMBER_TEXTS,
    ]
    for _ in range(700):
        year = _choose_mostly_valid(
            rng,
            [
                "2008",
                "2020",
                "2020",
                "2024",
                "2007",
                "2025",
                " 2020",
                "2020.0",
                "4e9",
                "x",
            ],
        )
        fields = [
            year,
            rng.choice([*COMMON_TAGS, *EDGE_CASE_TAGS, " java ", "NA", "#N/A"]),
            _choose_mostly_valid(rng, counts),
        ]
        fields += [
            _choose_mostly_valid(rng, NUMBER_TEXTS)
            for _ in range(rng.choice([0, 5, 6, 6, 6, 6, 8]))
        ]
        lines.append("\t".join(fields) + rng.choice(["", "", "\t\t"]))
    return lines + lines[-30:]


def _tag_events(rng: random.Random) -> list[tuple]:
    rare_tags = [f"rare-{i}" for i in range(60)]
    rows = []
    for post_id in range(900):
        year = rng.choice([2019, 2020, 2020, 2020, 2021, 2023, 2024, 1970])
        tags = rng.choices(COMMON_TAGS, range(20, 0, -2), k=rng.randint(1, 4))
        tags += rng.sample(EDGE_CASE_TAGS + rare_tags, rng.randint(0, 1))
        event_post_id = rng.choices([post_id, post_id % 40, None], [16, 2, 1])[0]
        metrics = (
            rng.randint(-5, 9),
            rng.randint(0, 3),
            int(rng.paretovariate(0.6)) + rng.choice([0, 5000]),
        )
        rows += [(tag, year, event_post_id, *metrics) for tag in tags]

    placeholder_tags = (COMMON_TAGS + rare_tags[:35]) * 3
    placeholder_rows = [
        (tag, 2020, 0, rng.randint(0, 3), 0, rng.randrange(5000, 5100))
        for tag in placeholder_tags
    ]
    many_tag_posts = [
        COMMON_TAGS[:7] + rng.sample(rare_tags[20:38], 9) for _ in range(13)
    ]
    chain_posts = [
        ["llm", "link-0"],
        *([f"link-{step}", f"link-{step + 1}"] for step in range(5) for _ in range(2)),
    ]
    peripheral_posts = [
        ["alone"],
        ["island-a", "island-b"],
        [f"far-{i}" for i in range(30)],
        ["far-0", "link-5"],
    ]
    duplicate_rows = [("python", 2021, 77_777, 1, 1, 10)] * 900 + [
        ("only-copies", 2021, 88_888, 0, 0, 0)
    ] * 100
    return (
        rows
        + placeholder_rows
        + duplicate_rows
        + make_event_rows(
            many_tag_posts + chain_posts + peripheral_posts, first_id=10_000
        )
    )


def _yearly_clean(rng: random.Random) -> list[tuple]:
    years = [2008, 2009, 2010, 2011, 2013, 2014, 2015, 2016, 2018, 2019]
    counts = {
        (year, tag): rng.choice([10, 10, 20, 40, rng.randrange(10, 900)])
        for tag in [*COMMON_TAGS, *EDGE_CASE_TAGS, *(f"rare-{i}" for i in range(40))]
        for year in rng.sample(years, rng.randint(1, len(years)))
    }
    for year in years:
        other_tags_total = sum(
            count for (row_year, _), count in counts.items() if row_year == year
        )
        counts |= {(year, "numpy"): 5000, (year, "filler"): 45_000 - other_tags_total}
    counts |= {
        (2017, "python"): 0,
        (2017, "only-in-a-void-year"): 0,
        (2008, "keras"): 0,
        (2009, "keras"): 0,
    }
    return [
        (
            year,
            tag,
            count,
            *(rng.choice([None, 0, 41, 41, 7 * count]) for _ in range(3)),
            None,
            0.5,
            -1.25,
        )
        for (year, tag), count in counts.items()
    ]


def _cohort_tags() -> list[tuple]:
    cohorts = {
        **presets.AI_COHORTS,
        "languages": ["python", "java", "c#", "java", "Python", " java"],
        "odd": EDGE_CASE_TAGS,
        "rare": [f"rare-{i}" for i in range(30)],
        "single": ["ios"],
        "unknown": ["never-used"],
        "": ["island-a", "python"],
    }
    return [
        (cohort, position, tag)
        for cohort, tags in cohorts.items()
        for position, tag in enumerate(tags, 1)
    ]
