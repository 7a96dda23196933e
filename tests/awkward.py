"""Synthetic edge-case tables with frequent ties, duplicates, nulls and malformed text.

Values are sampled from very small pools so that they collide and fall exactly on the boundaries
that the jobs check. All data is fictitious, and the corruption is intentional.
"""

import json
from datetime import datetime
from random import Random

from tests.support import timestamp_at

HEADLINE = "PRS30006032"
SERIES = [HEADLINE, *(f"S{number:02d}" for number in range(1, 24))]
AREAS = ["nation", "north", "Nation", "süd west", "a/b"]
FOLDERS = [
    "raw/a/",
    "raw/b c/",
    "raw/100%+x=1/",
    "d/",
    "raw/a/nested/",
    "raw/e/",
    "raw/f/",
]
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
OBSERVATION_VALUES = [
    None,
    0.0,
    0.1,
    0.2,
    0.3,
    -0.1,
    1.1,
    50.0,
    51.0,
    100.0,
    102.0,
    102.001,
    -7.5,
]
CUTOFF = datetime(2025, 9, 20, 2)

DATA_HEADER = b"series_id   \tyear\tperiod\t  value\tfootnote_codes"
DATA_LINES = [
    b"PRS30006032  \t2015\tQ01\t   1.5\t",
    b"PRS30006032\t2016\tQ01\t-\tR,\xe9",
    b"PRS30006032\t2019\tQ01\t0.000001",
    b"A\t2000\tQ01\t0.3\t\textra",
    b"A\t2001\tQ01\t0.1\t",
    b"A\t2001\tQ02\t0.2\t",
    b'"B\t 2000 \tQ01\t999999999999.999999\t',
    b"B\t2000\t\t1e3\t",
    b"B\t0000\tQ01\t1,5\t",
    b"B\t2002\tQ01\t7\x85\t",
    b"C\t20000\tQ01\t1\t",
    b"C\t2003",
    b"\t2000\tQ01\t1\t",
    b"#D\t2000\tQ01\t\t",
    b" \t ",
    b"",
]
OTHER_FILES = {
    "pr.class": [
        b"code\t class text\tw-t\n01\ta \t1\n2\n",
        b"w-t\tcode\r\n1.5\tx\ty\r\n",
        b"code",
    ],
    "PR.Class": [b"\n \t\nCode\tblank\n1\t\n"],
    "pr.twice": [b"a-b\tA b\n1\t2\n", b"a\ta\n1\tx\n", b"a\t\n1\t2\n"],
    'pr.o\'k & "é"': [b"a\n1\n"],
    "pr.txt": ["prose é\n\tindented\n".encode(), b"prose \xe9\n"],
    "pr.blank": [b"", b"\n\n"],
    ".lock": [b""],
    "index.html": [b"<html></html>"],
}
CODE_LISTS = {
    "pr.series": b"series_id\tsector code\tmeasure-code\nA\t1\tx\nA \t007\t0\r\nB\t\t0a\n\t7\n",
    "pr.sector": b"sector_text\tsector_code\nold\t7\n\t07\nnone\t\n",
    "pr.measure": b"measure_code\tmeasure_text\n00\tz\xe9ro\na\tletter",
}
LAST_MODIFIED_HEADERS = [
    "Thu, 01 Jan 1970 00:00:02 GMT",
    "Mon, 01 Jan 1970 00:00:01 GMT",
    "Mon, 30 Feb 1970 00:00:00 GMT",
    "Thu, 01 Jan 1970 00:00:01 GMT\n",
    "Thu, 01 Jan 1970",
    None,
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table in a dataset, keyed by table name."""
    rng = Random(seed)
    return {
        "observations": observations(rng),
        "revisions": _with_duplicates(rng, revisions(rng)),
        "series_catalog": series_catalog(rng),
        "sectors": [
            (1, None, "root"),
            (2, 1, None),
            (3, 4, "loop"),
            (4, 3, "loop"),
            (5, 99, "x"),
        ],
        "code_labels": [
            ("measure", "01", "M"),
            ("period", "Q01", "P"),
            ("footnote", "R", "F"),
        ],
        "listing_pages": listing_pages(rng),
        "remote_files": remote_files(rng),
        "stored_files": [
            (folder, name, rng.choice([999, 1000, 2000]), content)
            for folder, name, content in _generate_files(rng, FOLDERS[1:])
        ]
        + [(FOLDERS[1], name, 0, content) for name, content in CODE_LISTS.items()],
        "transfer_log": _with_duplicates(rng, transfer_log(rng)),
        "population_docs": population_docs(rng),
        "population_replies": _with_duplicates(rng, population_replies(rng)),
    }


def observations(rng: Random) -> list[tuple]:
    rows = []
    for index, series_id in enumerate(SERIES[:-2]):
        for quarter in range(2012 * 4, 2025 * 4):
            value_patterns = [
                rng.choice(OBSERVATION_VALUES),
                round(quarter - 8000 + rng.random(), 3),
                5.0,
                2.5 if quarter < 2020 * 4 else 4.0,
                round(10**11 + rng.randrange(10**9) / 1000, 3),
            ]
            key = (f"{series_id:17}", quarter // 4, QUARTERS[quarter % 4])
            rows.append((*key, value_patterns[index % 5], None, timestamp_at(0)))
    for _ in range(900):
        series_id = rng.choice(
            [*SERIES[:9], f" {HEADLINE}", "s01", "", "  ", "\t", None]
        )
        year = rng.choice([2012, 2013, 2014, 2026, 1899, 0, -1, 9999, None])
        period = rng.choice([*QUARTERS, "Q05", "Q05", " Q01 ", "q01", "M13", "", None])
        footnotes = rng.choice([None, "", " ", "R", " R , P,R,", 'say "a",\nb'])
        released_at = rng.choice(
            [timestamp_at(-1), timestamp_at(0), timestamp_at(1), CUTOFF]
        )
        rows.append(
            (
                series_id,
                year,
                period,
                rng.choice(OBSERVATION_VALUES),
                footnotes,
                released_at,
            )
        )
    return _with_duplicates(rng, rows)


def revisions(rng: Random) -> list[tuple]:
    rows = []
    for revision_id in rng.sample(range(-50, 1000), 260):
        series_id = rng.choice([*SERIES[:3], "NEW", f"rare{revision_id % 9}"])
        key = (series_id, rng.choice([2013, 2025]), rng.choice(["Q01", "Q05"]))
        payload = (
            rng.choice(OBSERVATION_VALUES),
            rng.choice([None, "P"]),
            rng.random() < 0.25,
        )
        released = rng.choice([-30, 0, 1, 30, 60, 90.5, 120.5, 1439, 1440, 27480])
        received = released + rng.choice([-5, 0, 60, 61, 3000, 27480])
        rows.append(
            (
                revision_id,
                *key,
                *payload,
                timestamp_at(released),
                timestamp_at(received),
            )
        )
    return rows


def series_catalog(rng: Random) -> list[tuple]:
    units = ["qoq", "index", "index", "yoy", "level", "index", "index", None]
    successors = {
        1: "S06",
        6: "S09",
        9: "S21",
        2: "S06",
        10: "S13",
        13: "S10",
        14: "S13",
    }
    successors |= {17: "S17", 18: "gone", 5: "S18", 3: "S01"}
    return [
        (
            series_id,
            index % 3,
            units[index % 8],
            rng.choice([1, 2, 2, 2, 3, 5, 99, None]),
            rng.choice(["01", "02", None]),
            rng.choice([*AREAS[:3], "nowhere", None]),
            rng.choice(["U", "U", "S", None]),
            None,
            rng.choice([2012, 2012, 2000, None]),
            2024,
            successors.get(index),
            rng.choice(["A title", None]),
        )
        for index, series_id in enumerate(SERIES)
    ]


def listing_pages(rng: Random) -> list[tuple]:
    names = ["pr.data.0.Current"] * 5 + ["pr.data.1", *OTHER_FILES]
    invalid_names = ["prdir/", "proto://host", "pr/../x", "pr\\x"]
    link_templates = [
        '<A HREF="/x">{}</A>',
        '<a id="n"\nhref="">{}</a>',
        '<a href="x" id="n">{}</a>',
    ]
    pages = []
    for folder in FOLDERS[:-1]:
        for day in range(6):
            listed_names = rng.sample(names + invalid_names, 9)
            links = [rng.choice(link_templates).format(name) for name in listed_names]
            html = rng.choice([None, "<p>Down</p>"] + ["".join(links)] * 9)
            pages.append(
                (
                    folder,
                    f"https://host.example/{folder}",
                    timestamp_at(day * 1440),
                    html,
                )
            )
    return pages


def remote_files(rng: Random) -> list[tuple]:
    return [
        (
            f"https://host.example/{folder}{name}",
            folder,
            name,
            rng.choice([None] + [content] * 20),
            rng.choice(LAST_MODIFIED_HEADERS),
            rng.choice(["", "status 503"] + [None] * 25),
        )
        for folder, name, content in _generate_files(rng, FOLDERS[:-1])
    ]


def transfer_log(rng: Random) -> list[tuple]:
    return [
        (
            attempt_id,
            rng.randrange(90),
            rng.choice(["a.example", "A.example"]),
            rng.choice(FOLDERS[:2]),
            rng.choice(["pr.a", "PR.A", f"pr.{attempt_id % 11}"]),
            rng.choice(["import"] * 5 + ["delete", "index", "other"]),
            timestamp_at(rng.choice([0, 1, 2, 14.999, 15, 60, 61, 120, 121.001, 600])),
            rng.choice([None, 0, 1500]),
            rng.choice([None, 0, 10, 25]),
            rng.choice([None, 1, 2]),
            rng.choice([None, None, None, None, "", "Zeta", "alpha", "é, x"]),
        )
        for attempt_id in rng.sample(range(1000), 300)
    ]


def population_docs(rng: Random) -> list[tuple]:
    def make_record() -> tuple:
        year = rng.choice([None, 1800, 2012, 2013, 2014, 2015, 2016, 2018, 2019, 2022])
        return (
            "name",
            year,
            rng.choice([None, 0.0, -5.0, 1000.0, 1100.5, 1300.0, 1450.0]),
        )

    nonempty_docs = [
        (area, timestamp_at(10), [None, *(make_record() for _ in range(25))])
        for area in AREAS[:3]
    ]
    return [
        *nonempty_docs,
        ("empty", timestamp_at(10), []),
        ("unknown", timestamp_at(10), None),
    ]


def population_replies(rng: Random) -> list[tuple]:
    def make_record() -> object:
        fields = {
            "Nation": rng.choice([None, ' é "x" ']),
            "Year": rng.choice(
                [2012, 2013, 2015, 2015, 2016, 2024, "2015", 2015.5, None]
            ),
            "Population": rng.choice([1000, 1100.5, 1300, -5, "1000", None, [1]]),
            "year": 2014,
        }
        return rng.choice([None, 7] + [fields] * 14)

    def make_response_body() -> str | None:
        text = json.dumps(
            {"data": [make_record() for _ in range(9)]}, indent=rng.choice([None, 2])
        )
        invalid_bodies = [
            None,
            "",
            "<html>",
            text[:-1],
            f"{text}x",
            text * 2,
            "null",
            "[]",
            '{"data": 1}',
        ]
        return rng.choice(invalid_bodies + [f" {text}\n"] * 14)

    return [
        (
            reply_id,
            rng.choice(["nation", *AREAS]),
            timestamp_at(rng.choice([5, 10, 20])),
            make_response_body(),
        )
        for reply_id in rng.sample(range(-20, 200), 70)
    ] + [(500, "never valid", timestamp_at(0), "{")]


def _generate_files(rng: Random, folders: list[str]) -> list[tuple[str, str, bytes]]:
    def make_data_file() -> bytes:
        lines = [DATA_HEADER, *rng.choices(DATA_LINES, k=rng.choice([0, 20, 20, 20]))]
        return rng.choice([b"\n", b"\r\n"]).join(lines)

    files = []
    for folder in folders:
        contents = {
            name: rng.choice(versions) for name, versions in OTHER_FILES.items()
        }
        contents |= {
            "pr.data.0.Current": make_data_file(),
            "pr.data.1": make_data_file(),
        }
        files += [(folder, *file) for file in contents.items() if rng.random() < 0.93]
    return files


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows
