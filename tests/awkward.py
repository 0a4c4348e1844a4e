"""Small input tables of edge-case values, sampled from low-cardinality pools to force frequent key collisions.

All data is synthetic, including the addresses, malformed responses and corrupt files.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta

from inkledger.runs import DAY, DUE_RUN

WINDOW_END = DUE_RUN.window_end
WINDOW_START = DUE_RUN.window_start
FETCHED_AT = datetime(2024, 11, 8, 8, 30)
ABSENT = object()

TEXTS = [
    *(
        None,
        "",
        " ",
        "plain",
        "Plain",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '","',
        "back\\slash",
        "ends\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "dos\r\nline",
        "\n",
        "\r",
        "\ttab",
        "#hash",
        "null",
        "\\N",
        "Zoë 李 😀",
        "\ufeffmark",
    ),
    *("nul\0byte", ',"id":', "}", "line\u2028break"),
]
NAMES = [
    *(
        None,
        "",
        "Lease",
        "Lease",
        "Lease 2",
        "Lease.2",
        " lead",
        "a…b c／d",
        "ﬁnal ½ №7",
        "Договор",
        "e\u0301é",
        "😀 x",
    ),
    *(
        "x" * 100,
        "x" * 61 + "y",
        "#" * 60 + "ab",
        "李" * 3000 + "tail",
        'a<b>c:d"e/f\\g|h?i*j.k l',
        "two\nlines",
        "$1",
    ),
]
USER_IDS = [f"u{number}" for number in range(24)] + [
    "U1",
    "u1 ",
    " u1",
    "u1|",
    "",
    "ü",
    "😀",
    "￮",
]
DOCUMENT_IDS = [f"d{number}" for number in range(110)] + ["D1", "d1 ", "", "😀", "￮"]
EMAILS = [
    *(
        None,
        "",
        " ",
        "a@x.example",
        "a@x.example",
        "A@x.example",
        " a@x.example ",
        "b@x.example",
        "É@x.example",
    ),
    *("é@x.example", "..", "up/../../down@x.example", "100%@x.example", "long" * 70),
    *(f"{letter}@y.example" for letter in "cdefghijklmn"),
]
STATUSES = ["signed"] * 8 + [
    "pending",
    "pending",
    "draft",
    "declined",
    "Signed",
    "signed ",
    "",
    None,
]
# Window boundaries, both occurrences of the repeated DST hour, and timestamps across the feed's date range.
EPOCHS = [
    *(
        None,
        0,
        WINDOW_START - 1,
        WINDOW_START,
        WINDOW_START + 1,
        WINDOW_END - 1,
        WINDOW_END,
        WINDOW_END + 1,
        1730622600,
        1730626200,
    ),
    *(WINDOW_START + day * DAY + 5000 for day in range(7)),
    *(
        WINDOW_START - day * DAY + offset
        for day in (1, 8, 20, 31, 37, 38)
        for offset in (0, 1)
    ),
]
NTZ_TIMESTAMPS = [
    None,
    *(
        datetime(2024, 3, 10, 1, 59, 59, 999999),
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 3),
    ),
    *(
        datetime(2023, 11, 5, 0, 59, 59),
        datetime(2023, 11, 5, 1),
        datetime(2023, 11, 5, 2),
    ),
    datetime(2024, 3, 31, 2, 30),
    *(
        datetime(2024, 6, 30, 23, 59, 59, 500000),
        datetime(2024, 7, 1),
        datetime(2024, 8, 14, 9),
        datetime(2024, 9, 23),
    ),
    *(
        datetime(2024, 9, 22, 23, 59, 59, 1),
        datetime(2024, 9, 22, 23, 59, 59, 2),
        datetime(2024, 9, 27, 10, 11, 12),
    ),
    *(datetime(1969, 12, 31, 16, 0, 0, 250000), datetime(2024, 11, 3, 1, 30)),
]
BATCH_TIMES = [
    *(
        "09-27-2024 10:11:12",
        "09-25-2024 23:59:59",
        "09-30-2024 00:00:00",
        "03-10-2024 02:30:00",
    ),
    "03-31-2024 02:30:00",
    *(
        "09-28-2024 08:00:00",
        "02-29-2024 01:02:03",
        None,
        "",
        "n/a",
        "02-30-2024 10:00:00",
        "9-7-2024 1:02:03",
    ),
    *(
        "09-27-2024 24:00:00",
        "09-27-2024 10:11:60",
        "2024-09-27 10:11:12",
        " 09-27-2024 10:11:12",
    ),
    *(
        "09-27-2024 10:11:12\n",
        "09-27-2024",
        "01-01-0000 00:00:00",
        "00-00-2024 00:00:00",
    ),
]
SNAPSHOT_TIMES = [
    *(
        "2024-05-01 10:11:12-07:00",
        "2024-01-01 00:10:00+05:30",
        " 2024-03-31 02:30:00 ",
        "2024-05-01 10:11:12",
        None,
    ),
    *(
        "",
        "never",
        "2024-05-01",
        "2024-05-01T10:11:12",
        "2024-02-30 10:11:12-07:00",
        "2024-05-01 10:11:12Z",
        "now",
    ),
]
NUMBERS = [
    "1714583472",
    " 1727400000 ",
    "0",
    "-5",
    "+7",
    "007",
    "1.5",
    "1e3",
    "\t5",
    str(2**63),
    "",
    "x",
    None,
]
FLAGS = [
    "True",
    "True",
    "True",
    "TRUE",
    "False",
    " true ",
    "t",
    "YES",
    "n",
    "0",
    "1",
    "2",
    "x",
    "",
    None,
]
LOAD_DATES = ["20240831", "20240926", "20240927", "20240929", "20240930", "20240930"]
BAD_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>gateway timeout</html>",
        '{"errors":[{"code":429}]}',
        '{"data":null}',
    ),
    '{"data":{"id":"d1"}}',
    *(
        '{"data":"none"}',
        '[{"data":[]}]',
        "null",
        "7",
        '{"data":[{"id":"d1"}]} trailing',
        '{"data":[{"id":"d1"}]}}',
    ),
    *(
        "{'data':[{'id':'d1'}]}",
        '{"meta":{"pagination":{"total_pages":9}}}',
        '{"Data":[{"id":"d1"}]}',
    ),
]
NESTED = {"a": {"b": {"c": None}}, "a.b": {}, "A": 10**30}
EXTRAS = [ABSENT] * 4 + [1, 1.5, "1", True, None, [], [{"in": 1}], {}, NESTED]
CONTENTS = [
    *(
        None,
        b"",
        b"None",
        b"%PDF",
        b"%PDF-1.4 cut off",
        b"%PDF-%%EOF",
        b"%PDF-1.4 \xff\x00\xfe %%EOF\n",
    ),
    *(b"%PDF-\xe2%%EOF" + b"\xf0" * 1019, b"%PDF-%%EOF" + b"x" * 1020, b" %PDF-%%EOF"),
]


class _RowGenerator(random.Random):
    def row(self, **choices: list) -> dict:
        sampled = {name: self.choice(values) for name, values in choices.items()}
        return {name: value for name, value in sampled.items() if value is not ABSENT}

    def rows(self, count: int, **choices: list) -> list[dict]:
        return [self.row(**choices) for _ in range(count)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def body(self, records: list[dict]) -> str | None:
        meta = self.row(
            meta=[{"pagination": {"total_pages": n}} for n in (0, 1, 2, 3, 3, 5, None)]
            + [3, ABSENT]
        )
        text = json.dumps(
            {"data": records, **meta},
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 2]),
        )
        bodies = [
            text,
            text[: self.randrange(len(text))],
            text[:-1],
            self.choice(BAD_BODIES),
        ]
        return self.choices(bodies, weights=[12, 1, 1, 4])[0]

    def member(self) -> dict:
        login = self.row(
            last_login=[*EPOCHS, ABSENT],
            ip=TEXTS,
            application=TEXTS,
            created_at=[ABSENT, None, 1710066600],
        )
        return self.row(
            id=[None, ABSENT, *USER_IDS, *(f"new{number}" for number in range(30))],
            full_name=TEXTS,
            email=EMAILS,
            status=TEXTS,
            access_rights=[ABSENT, "member"],
            banned=[True, False, None, ABSENT],
            created_at=[None, ABSENT, 0, 1711877400],
            last_login=[login, login, None, ABSENT],
            subscription=[
                self.row(status=TEXTS, type=[ABSENT, "team"], seats=EXTRAS),
                None,
                ABSENT,
            ],
            extra=EXTRAS,
        )

    def search_record(self) -> dict:
        epochs = [
            *EPOCHS,
            *map(str, EPOCHS[2:17]),
            "",
            "unknown",
            f" {WINDOW_END - 5}",
            1.5,
            True,
            [1],
            {},
            ABSENT,
        ]
        return self.row(
            id=[None, ABSENT, *DOCUMENT_IDS],
            user_id=[None, "new1", "new2", *USER_IDS],
            owner=EMAILS,
            document_name=NAMES,
            original_filename=[ABSENT, *TEXTS],
            status=STATUSES,
            created=epochs,
            updated=epochs,
            changed=epochs,
            extra=EXTRAS,
        )

    def user(self, user_id: str | None) -> dict:
        return {"id": user_id} | self.row(
            full_name=TEXTS,
            email=EMAILS,
            status=["active", "Active", None],
            last_login=[None, 0, 1719388799, 1719388800, 1719388801, 1727000000],
            subscription_status=["active", "active", "Active", None],
            subscription_type=["team", "basic", "", None],
            last_login_datetime=NTZ_TIMESTAMPS,
            toexport=[True, False, None],
            dataloader=[None, "20240924", "20240927", "20241231"],
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, enforcing only the constraints the jobs rely on, such as unique stored IDs."""
    rng = _RowGenerator(seed)
    timestamps = [
        FETCHED_AT + timedelta(minutes=30 * step, microseconds=micros)
        for step in range(-1, 5)
        for micros in (0, 1)
    ]
    owners = [None, "nobody", *USER_IDS]

    users = [rng.user(user_id) for user_id in rng.sample(USER_IDS, 24)]
    staged_users = [
        rng.user(user_id) for user_id in rng.choices([None, *USER_IDS], k=16)
    ]
    staged_users += [user | {"dataloader": "20240925"} for user in users[:8]]

    emails = {user["id"]: user["email"] for user in users}
    keys = [
        f"contracts/{email}/09-27-2024T10-11-12/{name}.pdf"
        for email in EMAILS[1:9]
        for name in ("Lease", "")
    ]
    keys += [
        "",
        "inbox/x.pdf",
        "contracts/a/13-45-2023T99-00-00/x.pdf",
        "contracts/a/01-01-2024T00-00-00/x.pdf\n",
    ]
    keys += [
        "contracts/a/01-01-2024T00-00-00/two\nlines.pdf",
        "contracts/a/٠١-01-2024T00-00-00/x.pdf",
    ]
    documents = []
    for document_id in rng.sample(DOCUMENT_IDS, 60):
        document = {"id": document_id} | rng.row(
            owner_id=[None, *emails, *[users[0]["id"]] * 12],
            document_name=[*NAMES, "y" * 40_000],
            created=NTZ_TIMESTAMPS,
            updated=NTZ_TIMESTAMPS,
            added=NTZ_TIMESTAMPS,
            original_filename=TEXTS,
            s3_id=[None, f"own/{document_id}", *keys],
        )
        if rng.random() < 0.3:
            document |= {
                "document_name": "Lease",
                "updated": datetime(2024, 9, 27, 10, 11, 12),
            }
        documents.append(document)

    snapshots = rng.rows(
        130,
        id=[None, *USER_IDS],
        full_name=TEXTS,
        email=EMAILS,
        status=["active"] * 6 + ["", None],
        last_login=NUMBERS,
        ip=["192.0.2.1", "192.0.2.2", "", None],
        application=TEXTS,
        created_at=NUMBERS,
        last_login_datetime=SNAPSHOT_TIMES,
        created_at_datetime=SNAPSHOT_TIMES,
        toexport=FLAGS,
        dataloader=LOAD_DATES,
    )
    snapshots += [
        row | {"dataloader": rng.choice(LOAD_DATES)} for row in snapshots[:30]
    ]
    batches = rng.rows(
        260,
        id=[None, *DOCUMENT_IDS],
        owner_id=owners,
        document_name=NAMES,
        created=BATCH_TIMES,
        updated=BATCH_TIMES,
        original_filename=TEXTS,
        s3_id=[None] * 60 + keys,
        dataloader=LOAD_DATES,
    )
    batches += [
        row | {"dataloader": rng.choice(LOAD_DATES)} for row in batches[:60]
    ] + [{"dataloader": "20240928"}]
    changes = rng.rows(
        500,
        id=[None, *DOCUMENT_IDS, *["d0"] * 30],
        user_id=owners,
        owner=EMAILS + ["a@x.example"] * 30,
        document_name=NAMES,
        original_filename=TEXTS,
        status=STATUSES,
        created=EPOCHS,
        updated=EPOCHS,
        changed=EPOCHS[:8],
        received_at=[
            datetime(2024, 11, 8, 8) - timedelta(days=days, microseconds=micros)
            for days in (0, 3, 7, 30)
            for micros in (0, 1)
        ],
    )

    def make_responses(count: int, make_record, **choices: list) -> list[dict]:
        return [
            {
                "response_id": response_id,
                "body": rng.body(
                    [make_record() for _ in range(rng.choice([0, 1, 4, 9]))]
                ),
            }
            | rng.row(
                organization_id=["o1", "o2", "O1", ""],
                page=[1, 1, 2, 3, 4, 0],
                fetched_at=timestamps,
                **choices,
            )
            for response_id in rng.sample(range(1000), count)
        ]

    files = rng.rows(
        260, id=[None, *DOCUMENT_IDS], downloaded_at=timestamps, content=CONTENTS
    )
    tables = {
        "member_pages": make_responses(30, rng.member),
        "search_pages": make_responses(
            160, rng.search_record, searched_email=EMAILS[1:9]
        ),
        "export_emails": rng.with_copies(
            [{"email": email} for email in rng.sample(EMAILS, 20)]
        ),
        "document_files": [
            row | {"download_id": i} for i, row in enumerate(files, start=-5)
        ],
        "document_feed": rng.with_copies(
            [row | {"change_id": i} for i, row in enumerate(changes, start=-5)]
        ),
        "user_snapshots": rng.with_copies(snapshots),
        "document_batches": rng.with_copies(batches),
        "archive_objects": [
            {
                "s3_id": key,
                "size_bytes": rng.choice([0, 10, 2**40]),
                "modified_at": FETCHED_AT,
            }
            for key in rng.sample(sorted(set(keys)), 15)
            + [f"own/{name}" for name in DOCUMENT_IDS[:70]]
        ],
        "staged_users": rng.with_copies(staged_users),
        "stored_users": users,
        "stored_documents": documents,
    }

    calls = rng.rows(
        4000,
        organization_id=["o1"] * 9 + ["O1", ""],
        called_at=[
            *timestamps[:5],
            FETCHED_AT - timedelta(days=1),
            datetime(2024, 11, 8),
        ],
        endpoint=["members", "search", "download", "download"],
        page=[None, 1, 2],
        searched_email=EMAILS[:2],
        document_id=[None, "d1", "D1"],
        document_updated=[None, 1],
        http_status=[200, 200, 429, None],
        rate_remaining=[None] * 200 + ["499", "1234567890", "٣", "3\n", *NUMBERS],
    )
    times = [f"11-0{day}-2024T0{2 if day < 3 else 1}-23-20" for day in range(1, 8)] + [
        "11-03-2024T01-30-00"
    ]
    times += ["11-01-2024T01-00-00", "11-07-2024T23-59-59", "11-08-2024T00-00-00"]
    names = ("Lease", "Lease_2", "", "x" * 61)
    uploads = rng.rows(
        900,
        s3_id=[
            f"contracts/{email}/{time}/{name}.pdf"
            for email in EMAILS[1:9]
            for time in times
            for name in names
        ],
        size_bytes=[0, 10, 20],
        modified_at=timestamps[:3],
        sha256=[
            None,
            *(hashlib.sha256(content).hexdigest() for content in CONTENTS[4:8]),
        ],
    )
    return tables | {
        "service_calls": [row | {"call_id": i} for i, row in enumerate(calls)],
        "archive_uploads": [
            row | {"upload_id": i} for i, row in enumerate(uploads, start=-5)
        ],
    }
