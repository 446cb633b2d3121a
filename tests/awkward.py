"""A small dataset covering every edge case the tables allow.

All data is synthetic, including the deliberately corrupted lines and archives.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from tests.support import make_zip_bytes

MAX_INT = 2**31 - 1

EDGE_CASE_LABELS = [
    *("", " ", "Alexa ", "ALEXA", "NULL", "NA", "O'Neil", 'Jo, "Vo"', "#1", "a\\tb"),
    *(
        "Zo\u00eb",
        "Zoe\u0308",
        "\uff21da",
        "\U00020000da",
        "\U00020001da",
        "x" * 20,
        "y" * 21,
    ),
]
PLAIN_LABELS = [
    *(
        "Alexa",
        "Alex",
        "Alexia",
        "Alexis",
        "Ana",
        "Anna",
        "Annna",
        "Hanna",
        "Hannah",
        "Ada",
    ),
    *(
        "Ava",
        "Eva",
        "Eve",
        "DeWitt",
        "Deanna",
        "Liam",
        "Laim",
        "Mia",
        "Mya",
        "Zoe",
        "A",
        "B",
    ),
]
EDGE_CASE_STATES = [
    None,
    None,
    None,
    "",
    "ca",
    "CAX",
    "ZZ",
    "NULL",
    "a\tb",
    "\\n\n\r",
    '"',
]
EDGE_CASE_SEXES = ["", "f", "U", "FF"]
EDGE_CASE_YEARS = [-5, 0, 1876, 1879, 1880, 1884, 1885]
EDGE_CASE_TOTALS = [0, -7, 1, 2, MAX_INT, MAX_INT, -MAX_INT]

# The last two names differ only in case; Alaska has no outline.
STATES = [
    ("AK", "Alaska"),
    ("CA", "California"),
    ("DC", "District of Columbia"),
    ("NA", "Narrow Land"),
    ("NY", "New York"),
    *[(f"S{letter}", f"State {letter}") for letter in "ABCDEFG"],
    ("TW", "Twin"),
    ("TX", "TWIN"),
]

EDGE_CASE_LINES = {
    "yob2000.txt": [
        *(
            "",
            "   ",
            "name,sex,count",
            "Ava,F,5,extra",
            "Ava,F",
            ",F,5",
            "Ava;F;5",
            "#Ava,F,+6",
        ),
        *(
            '"Jo, ""Vo""",F,"7"',
            "Ava,F, 007 ",
            "Ava,F,7.5",
            "Ava,F,-7",
            "Ava,F,3000000000",
        ),
        *(
            "NULL,F,8",
            "Ava ,F,9",
            "Ava,f,5",
            f"{'z' * 5000},F,5",
            "Ava,F,\t7",
            "Ava,F,\u0667",
        ),
        *('"",F,5', "\t", "Ava,F,1e3", "Ava,F,+", "A\rb,F,5", "Ava,F,5\r"),
    ],
    "CA.TXT": [
        *(
            ",F,2000,Ava,2",
            "NA,F,2000,NA,5",
            "ZZ,F,2000,Ava,5",
            "CA,F,40000,Ava,5",
            "CA,F,,Ava,5",
        ),
        *(
            '"CA","F","2000","Ava","1,204"',
            "CA,X,19x4,Ava,5",
            "CA,F, 2000 ,Ava,1,,",
            "CA,F,2000",
        ),
    ],
    **{
        name: ["Eve,F,5", ""]
        for name in ("yob.txt", "yob1984", "yob01984.csv", "YOB1984.txt")
    },
    **{
        name: ["NY,M,2001,Liam,5"] for name in ("NOTES.PDF", "_late %41+b=c.csv", "007")
    },
    "yob1900_1984.txt": ["Eve,F,6"],
    "yob2001.txt": ["\ufeffEve,F,7", "\ufeff"],
    "NY.TXT": ["\ufeffNY,F,2000,Eve,5", "NY,F,2000,Eve,6"],
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    national_rows = [row[:3] + row[4:] for row in _make_feed_rows(rng, 900)]
    state_rows = _make_feed_rows(rng, 2500)
    lines = _make_feed_lines(national_rows[:100], state_rows[:200])
    names = _make_first_names()
    return {
        "feed_lines": lines,
        "feed_archives": _make_archives(lines),
        "national_counts": national_rows + [("Alexa", "F", 2000, MAX_INT)] * 3000,
        "state_counts": state_rows + [("Alexa", "F", 2000, "CA", 5)] * 3000,
        "count_revisions": _make_revisions(rng, state_rows),
        "first_names": names,
        "registries": _make_registries(rng, names),
        "states": STATES,
        "state_outlines": _make_outlines(),
    }


def _sample_with_edge_cases(rng: random.Random, typical_values, edge_cases):
    return rng.choice(edge_cases if rng.random() < 0.06 else typical_values)


def _make_count_fields(rng: random.Random, years: list[int]) -> tuple:
    return (
        _sample_with_edge_cases(rng, "FFM", EDGE_CASE_SEXES),
        _sample_with_edge_cases(rng, years, EDGE_CASE_YEARS),
        _sample_with_edge_cases(
            rng,
            [code for code, _ in STATES] + ["CA"] * 6 + [None] * 3,
            EDGE_CASE_STATES,
        ),
        _sample_with_edge_cases(
            rng, [5, 5, 5, 6, 6, 7, 10, 25, 60, 300], EDGE_CASE_TOTALS
        ),
    )


def _make_feed_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    years = [1999, 2000, 2001, 2015, 2016]
    rows = [
        (
            _sample_with_edge_cases(rng, PLAIN_LABELS, EDGE_CASE_LABELS),
            *_make_count_fields(rng, years),
        )
        for _ in range(n_rows)
    ]
    return [
        tuple(None if rng.random() < 0.02 else value for value in row) for row in rows
    ]


def _make_first_names() -> list[tuple]:
    labels = [*PLAIN_LABELS[:-3], "A", "B", *EDGE_CASE_LABELS, "Alexa", "Mia", "Unused"]
    return [
        ((i - 4) * (1 if i % 3 else 2**33 + 63), label)
        for i, label in enumerate(labels)
    ]


def _make_registries(rng: random.Random, names: list[tuple]) -> list[tuple]:
    codes = [code for code, _ in names[:-1]] + [999, 1063]
    years = [1909, 1910, 1950, 1961, *range(1994, 2004)]
    facts = [(rng.choice(codes), *_make_count_fields(rng, years)) for _ in range(5000)]
    zero_sum_rows = [(codes[0], "Z", 1990, "NY", 5), (codes[1], "Z", 1990, "NY", -5)]
    return facts + facts[:50] + zero_sum_rows + [(codes[0], "F", 2000, "CA", 5)] * 3000


def _make_outlines() -> list[tuple]:
    """Build unit squares on a grid, so that some states share an edge and others only a corner."""
    regions = [name.lower() for _, name in STATES[1:-1]] + ["lake", "california"]
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [
        (5 * ring + i, ring, ring % 4 + dx - 1.0, ring // 4 + dy + 0.5, region, None)
        for ring, region in enumerate(regions)
        for i, (dx, dy) in enumerate(corners)
    ]


def _make_revisions(rng: random.Random, state_rows: list[tuple]) -> list[tuple]:
    keys = [row[:4] for row in state_rows[:150] + _make_feed_rows(rng, 30)] + [
        ("Alexa", "F", 2000, "CA")
    ]
    rows = []
    for revision_id in rng.sample(range(1000), 500):
        issued_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            hours=6 * rng.randrange(12)
        )
        delay = timedelta(
            days=rng.choice([0, 0, 1, 9]), microseconds=rng.choice([0, 1])
        )
        total = rng.choice([None, 0, 5, 9, 400])
        rows.append(
            (revision_id, issued_at, issued_at + delay, *rng.choice(keys), total)
        )
    return rows + rows[:61]


def _make_feed_lines(
    national_rows: list[tuple], state_rows: list[tuple]
) -> list[tuple]:
    def to_csv_line(*values) -> str:
        quoted = ('"' + str(value).replace('"', '""') + '"' for value in values)
        return ",".join(
            field if value is not None else "" for value, field in zip(values, quoted)
        )

    files_by_folder = {
        "first": EDGE_CASE_LINES,
        "second/part": {
            "yob2000.txt": [
                to_csv_line(label, sex, total) for label, sex, _, total in national_rows
            ],
            "CA.TXT": [
                to_csv_line(st, sex, yob, label, total)
                for label, sex, yob, st, total in state_rows
            ],
        },
    }
    return [
        (folder, name, line_no, line)
        for folder, files in files_by_folder.items()
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_archives(lines: list[tuple]) -> list[tuple]:
    """Zip the ``feed_lines`` rows into one archive per folder, and add two corrupt archives."""
    folders: dict[str, dict] = {}
    for folder, name, _, line in lines:
        members = folders.setdefault(folder, {"notes.pdf": b"%PDF\xff\n"})
        members[name] = members.get(name, "") + line + "\r\n"
    valid_archives = [make_zip_bytes(members) for members in folders.values()]
    contents = [*valid_archives, valid_archives[0][:-30], b""]
    return [(i, f"delivery_{i}.zip", content) for i, content in enumerate(contents)]
