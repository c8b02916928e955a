"""Generate a small archive full of edge cases: nulls, ties, duplicates and dangling foreign keys.

Values are sampled from short lists so that collisions are frequent. All names, addresses and
messages, including the deliberately corrupted text, are synthetic.
"""

import json
from datetime import datetime
from random import Random

from tests.support import day, encode_base64url, fingerprint, make_snapshot_json, utc

PINNED_URL = "https://inbox.example/#all"
VIDEO_URL = "https://tube.example/watch"
URLS = [
    PINNED_URL,
    "",
    "a",
    "bc",
    "ab",
    "c",
    "about:blank",
    "file:///home/notes",
    "https://A.Example:8443/x y",
    "https://docs.a.example/Café?q=1",
    "https://nota.example/",
    "https://a.example.?next=http://b.example",
    "http://b.example/～",
    "http://b.example/🌱",
    'https://b.example/"quoted"\\\n',
    VIDEO_URL,
    VIDEO_URL + "?",
    VIDEO_URL + "?t",
    VIDEO_URL + "?t=1&",
    VIDEO_URL + "?&t=1",
    VIDEO_URL + "?v=1",
    VIDEO_URL + "?v=1&t=274s",
    VIDEO_URL + "?t=3&v=1&t=4&tt=5&T=6",
    VIDEO_URL + "?v=$1&t=2#c?t=9",
    VIDEO_URL + "#x?t=1\n#",
    "https://Tube.example/watch?v=2",
    *(f"https://site{i % 3}.example/{i}" for i in range(14)),
]
UNSAVED_URLS = [f"https://new.example/{i}" for i in range(8)]
NAMES = [
    "work",
    "Work",
    "WORK",
    "work ",
    "",
    " ",
    "\xa0work\u3000",
    "a/b",
    "CAFÉ  todo",
    "План\tb",
]
TAGS = [
    None,
    [],
    [None],
    ["todo"],
    ["todo", "todo", None],
    ["it's done", "work"],
    ["a b", "café"],
]
TITLES = ["", "Inbox", "inbox", 'CAFÉ "au"\nlait 🌱']
ICONS = [None, "", "https://icons.example/1.ico"]
# The last timestamp falls in the hour skipped when daylight saving time starts in North America.
TIMES = [
    day(-400),
    datetime(2024, 7, 1),
    day(44),
    day(45),
    datetime(2025, 3, 9, 2, 30, 0, 120_999),
]

SENDERS = [
    None,
    "",
    "nobody",
    "a@",
    "a@x.example",
    "A@X.example",
    "Shop <a@x.example>",
    '"b@y.example" <c@z.example>',
    "a@b_c@d e@@f",
]
SUBJECTS = [None, "", "Back in BLACK", "black friday", "50% off (today)", "Café"]
BODIES = [
    None,
    "",
    " friday only",
    "\nfriday",
    "black🌱friday \\ 50 off ???>>>",
    f"See {PINNED_URL}, <{VIDEO_URL}?v=1>. Or (https://other.example/a.)! HTTP://no http://. {PINNED_URL}",
]
LABELS = [
    None,
    [],
    [None],
    ["UNREAD", "UNREAD"],
    ["INBOX", "unread"],
    ["UNREAD", None, "INBOX"],
]
INSTANTS = [
    None,
    utc(2023, 12, 31, 23, 59),
    utc(2024, 1, 1),
    utc(2024, 11, 29, 3),
    utc(2024, 12, 31),
    utc(2024, 12, 31, 0, 0, 0, 1),
    utc(2025, 3, 1, 1),
]
DATE_HEADERS = [
    None,
    "",
    "soon",
    "30 Feb 2024 10:00 +0000",
    "Fri, 29 Nov 2024 08:00:00 -0330",
    "fri ,  1  NOV 24 00:00 ut (UTC)",
    "31 Oct 2024 19:59:59 EDT",
    "1 Jul 99 08:00:00 PST",
    "9 Mar 2025 02:30:00",
]
RECEIPT_TIMES = [
    None,
    "",
    "n/a",
    "1.5",
    "-5",
    "1730419199999",
    "1730419200000",
    "1740000000000",
]
MALFORMED_BASE64 = ["Q", "QQ=", "Pz8/", "QU JD", encode_base64url(b"\xff")]
MALFORMED_SNAPSHOTS = [
    '{"tabs": [',
    '{"tabs": null}',
    '{"tabs": "[]"}',
    '{"tabs": []} x',
    '["a", 1]',
    "[null]",
]


def tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    return {
        **_generate_link_tables(rng),
        "email": _generate_emails(rng),
        "snapshot_file": _generate_snapshot_files(rng),
        "tab_capture": _generate_captures(rng),
        "store_edit": _generate_edits(rng),
        "mail_message": [
            (seq, rng.choice(INSTANTS[1:]), *_generate_message(rng, "mimetype"))
            for seq in rng.sample(range(1000), 150)
        ],
        "mail_export_line": _generate_export_lines(rng),
        "open_request": [
            (
                request_id,
                rng.choice([None, *NAMES]),
                tags,
                rng.choice([None, True, False]),
            )
            for request_id, tags in enumerate(
                [*TAGS, [""], ["work", "todo", "work"], *[None, []] * 8]
            )
        ],
        "search_request": [
            (request_id, term, year)
            for request_id, (term, year) in enumerate(
                [
                    (term, 2024)
                    for term in ("", "%", "BLACK_friday", "50\\% off", "50%off", "(to")
                ]
                + [
                    (term, 2024)
                    for term in ("\\\\", "\\friday\\", "b%k%_day", "CAFÉ", "?.", "_")
                ]
                + [("", year) for year in (2023, 2025, 0, 10_000, -1)]
            )
        ],
        "url_rule": [
            (1, "tag_host", "A.example", "a"),
            (2, "tag_host", "docs.a.example", "a"),
            (3, "tag_host", "example", "any"),
            (4, "tag_host", "b.example", None),
            (5, "block_url", "about:blank", None),
            (6, "block_host", "A.EXAMPLE", None),
            (7, "block_url", "https://docs.a.example/Café?q=1", None),
            (8, "block_host", "a.example", None),
            (9, "block_host", "", None),
            (10, "other", "b.example", "b"),
        ],
    }


def _generate_link_tables(rng: Random) -> dict[str, list]:
    def random_time():
        return rng.choice([None, *TIMES])

    tab_urls = {3 * i + 1: url for i, url in enumerate(URLS)}
    groups, memberships, seen_hashes = [], [], set()
    for group_id in range(2, 150, 2):
        member_ids = rng.sample(
            list(tab_urls)[1 + group_id % 30 :][:7], rng.choice([0, 1, 2, 5, 6])
        )
        member_ids += [1] * (rng.random() < 0.8)
        url_hash = fingerprint(tab_urls[tab_id] for tab_id in member_ids)
        url_hash = f"stale{group_id}" if url_hash in seen_hashes else url_hash
        seen_hashes.add(url_hash)
        groups.append(
            (
                group_id,
                rng.choice(NAMES),
                rng.choice(TAGS),
                url_hash,
                random_time(),
                random_time(),
            )
        )
        memberships += [
            (tab_id, group_id) for tab_id in member_ids + [999] * (rng.random() < 0.3)
        ]
    memberships += [(tab_id, 999) for tab_id in list(tab_urls)[::3]]
    return {
        "tab": [
            (
                tab_id,
                rng.choice(TITLES),
                url,
                rng.choice(ICONS),
                random_time(),
                random_time(),
            )
            for tab_id, url in tab_urls.items()
        ],
        "tab_group": groups,
        "tab_group_tab": [
            (membership_id, *membership, rng.choice([None, 0, 1, 1, 5]), random_time())
            for membership_id, membership in enumerate(memberships, 1)
        ],
    }


def _generate_emails(rng: Random) -> list:
    recipients = [
        None,
        [],
        ['"Doe', 'Jo" <J@x.example>', None, "j@x.example,k@x.example"],
    ]
    return [
        (
            2 * i,
            f"m{i}",
            *map(rng.choice, (SENDERS, recipients, SUBJECTS, BODIES, INSTANTS, LABELS)),
        )
        for i in range(120)
    ]


def _generate_snapshot_files(rng: Random) -> list:
    urls = URLS[:6] + UNSAVED_URLS

    def generate_tab() -> dict | None:
        fields = {
            "id": rng.randrange(9),
            "title": rng.choice(TITLES),
            "url": rng.choice(urls),
            "favIconUrl": rng.choice(ICONS),
            "group": rng.choice([None, *NAMES[:3]]),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.99
        }
        return sampled_fields if rng.random() < 0.99 else None

    def generate_snapshot_json() -> str:
        names = rng.sample([*NAMES[:3] * 4, "unused", None], rng.choice([0, 1, 1, 2]))
        timestamps = [
            None,
            "last week",
            "2025-03-09T02:30:00.5+05:30",
            "2026-01-01T00:00:00.000Z",
        ]
        document = {
            "timestamp": rng.choice(timestamps),
            "groups": [{"name": name, "tags": rng.choice(TAGS)} for name in names]
            or None,
            "tabs": [generate_tab() for _ in range(rng.randrange(12))],
        }
        return json.dumps(document, indent=rng.choice([None, 1]), ensure_ascii=False)

    contents = (
        [generate_snapshot_json() for _ in range(60)]
        + MALFORMED_SNAPSHOTS
        + ["", "[]", '\u3000["a", "", "a"]\n']
    )
    contents += [
        json.dumps([generate_tab(), generate_tab()]),
        " u1\r\n\xa0\r u2 \n\nu1",
        *contents[:6],
    ]
    paths = ["tabs.json", "tabs_a.json", "tabs_B (1).json"] * 4 + [
        "Tabs.json",
        "tabs/tabs.json",
    ]
    ids = rng.sample(range(1000), len(contents))
    files = [
        (i, *map(rng.choice, (paths, TIMES)), text) for i, text in zip(ids, contents)
    ]
    chained_snapshots = [
        make_snapshot_json({"x": [f"link{i}"], "y": [f"link{i + 1}"]}) for i in range(7)
    ]
    return files + [
        (2000 - i, "tabs.json", day(i), text)
        for i, text in enumerate(chained_snapshots)
    ]


def _generate_captures(rng: Random) -> list:
    seconds = [
        None,
        None,
        0.0,
        -0.0,
        12.9,
        -0.5,
        1e15,
        1e15 - 1,
        float("nan"),
        float("inf"),
    ]
    rows = []
    for capture_id in rng.sample(range(500), 90):
        urls = rng.choice([URLS[:6], URLS[:26] + UNSAVED_URLS])
        for position in rng.sample(range(9), rng.choice([1, 1, 2, 6])):
            # Even the name and timestamps can differ between rows of the same capture.
            choices = (
                TIMES,
                TIMES,
                NAMES,
                [None, 7],
                [None, *TITLES],
                urls,
                ICONS,
                seconds,
            )
            rows.append((capture_id, position, *map(rng.choice, choices)))
    return rows + rng.choices(rows, k=60)


def _generate_edits(rng: Random) -> list:
    edit_types = (
        ["update_group"] * 8
        + ["add_member"] * 8
        + ["delete_group", "delete_tab", "other"]
    )
    urls = [
        None,
        [],
        [None],
        [PINNED_URL],
        ["a", "bc"],
        ["c", None, "ab"],
        ["x"],
        ["y"],
        ["x", "x"],
    ]
    group_ids = [None, 999, 2, 2, 2, *range(2, 60, 2)]
    tab_ids = [None, 999, 1, 4, 118]
    choices = (
        TIMES,
        edit_types,
        group_ids,
        tab_ids,
        [None, 0, 3],
        [None, *NAMES],
        TAGS,
        urls,
    )
    rows = [(edit_id, *map(rng.choice, choices)) for edit_id in range(160)]
    return rows + rng.choices(rows, k=20)


def _generate_message(rng: Random, mime_type_field: str) -> tuple:
    def generate_part(depth: int) -> dict:
        valid_bodies = [encode_base64url(body) for body in BODIES[1:]]
        data = rng.choice(
            [None, *valid_bodies * 4, valid_bodies[1].rstrip("="), *MALFORMED_BASE64]
        )
        fields = {
            mime_type_field: rng.choice(
                ["text/plain", "text/plain", "text/html", None]
            ),
            "body": rng.choice([None, *[{"data": data}] * 5]),
        }
        if depth < 2 and rng.random() < 0.5:
            fields["parts"] = rng.sample(
                [None, generate_part(depth + 1), generate_part(depth + 1)], depth + 1
            )
        return fields

    header_ids = [None, "", " ", *(f"<{i}>" for i in range(40)), " <1> "]
    header_values = {
        "From": SENDERS,
        "Subject": SUBJECTS,
        "subject": SUBJECTS,
        "To": [None, "", '"Doe, Jo" <j@x.example>', "a@x,b@x, , c@x"],
        "Date": DATE_HEADERS,
        "Message-ID": header_ids,
        "message-id": header_ids,
        "In-Reply-To": header_ids,
    }
    header_names = rng.choices(list(header_values), k=rng.randrange(10))
    headers = [None] + [
        {"name": name, "value": rng.choice(header_values[name])}
        for name in header_names
    ]
    payload = rng.choice(
        [None, generate_part(0), *[generate_part(0) | {"headers": headers}] * 8]
    )
    message_id = f"m{rng.randrange(90, 160)}"
    return message_id, rng.choice(RECEIPT_TIMES), rng.choice(LABELS), payload


def _generate_export_lines(rng: Random) -> list:
    keys = ("id", "internalDate", "labelIds", "payload")
    lines = [
        json.dumps(dict(zip(keys, _generate_message(rng, "mimeType"))))
        for _ in range(90)
    ]
    lines += [
        lines[0],
        lines[1][:-1],
        lines[2] + "}",
        "",
        " \t",
        "oops",
        "oops",
        "{}",
        "null",
    ]
    lines += [
        '{"id": 5}',
        '[{"id": "m1"}]',
        '{"id": "", "internalDate": 1740000000000}',
    ]
    return [(i, f"export{i % 2}.jsonl", line) for i, line in enumerate(lines)]
