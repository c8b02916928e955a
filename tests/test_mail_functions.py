"""All addresses and malformed data in this module are synthetic."""

from email.utils import parsedate_to_datetime
from itertools import product

from pyspark.sql.functions import col

from linkmail.functions import mail
from linkmail.schemas import build_mail_payload_schema
from tests.support import encode_base64url, evaluate, utc

PAYLOAD_SCHEMA = f"payload {build_mail_payload_schema('mimetype')}"


def plain(data: str | None, mimetype: str = "text/plain") -> dict:
    return {"mimetype": mimetype, "body": {"data": data}}


def test_parse_date_matches_standard_library(spark):
    zones = [
        "",
        "+0000",
        "-0000",
        "-0330",
        "+0545",
        "-0030",
        "GMT",
        "CEST",
        "pdt",
        "-0800 (PST)",
    ]
    date_strings = [
        " ".join(fields)
        for fields in product(
            ["", "Mon,", "sun, "],
            ["1 Jul", "09 MAR", "28  feb"],
            ["2025", "1970", "68", "69", "00"],
            ["02:30", "23:59:59", "8:5:3"],
            [*zones, *mail.ZONE_OFFSET_HOURS],
        )
    ]
    parsed = map(parsedate_to_datetime, date_strings)
    expected = [dt if dt.tzinfo else utc(*dt.timetuple()[:6]) for dt in parsed]
    assert (
        evaluate(spark, "v string", date_strings, mail.parse_date(col("v"))) == expected
    )


def test_parse_date_returns_null_for_unsupported_formats_and_invalid_dates(spark):
    inputs = [
        " ",
        "yesterday",
        "2025-03-11T10:14:19Z",
        "Tue, 3 Dec 2024",
        "Tue 3 Dec 2024 10:00",
        "29 Feb 2023 10:00",
        "0 Jan 2024 10:00",
        "1 Foo 2024 10:00",
        "1 Jan 202 10:00",
        "1 Jan 0000 10:00",
        "1 Jan 2024 24:00",
        "1 Jan 2024 10:60",
        "1 Jan 2024 10:00:60",
        "1 Jan 2024 10:00 +2400",
        "1 Jan 2024 10:00 +01:00",
        "1 Jan 2024 10:00 GMT and more",
    ]
    assert evaluate(spark, "v string", inputs, mail.parse_date(col("v"))) == [
        None
    ] * len(inputs)


def test_get_header_returns_first_case_sensitive_match_even_if_null(spark):
    def make_payload(*pairs):
        return {
            "headers": [
                None,
                *({"name": name, "value": value} for name, value in pairs),
            ]
        }

    payloads = [
        make_payload(("to", "a"), ("To", "b"), ("To", "c")),
        make_payload(("To", None), ("To", "c")),
    ]
    to_header = mail.get_header(col("payload"), "To")
    assert evaluate(spark, PAYLOAD_SCHEMA, [*payloads, {}, None], to_header) == [
        "b",
        None,
        None,
        None,
    ]


def test_extract_text_body(spark):
    part_one = plain(encode_base64url("one"))
    part_two = plain(encode_base64url("two"))
    cases = [
        (
            {"parts": [part_one, plain("!", "text/html"), part_two, plain(None), None]},
            "part",
            "two",
        ),
        (plain("Pz8_Pj4-", "text/html"), "payload", "???>>>"),
        (plain("QQ"), "payload", "A"),
        (plain(""), "payload", ""),
        (part_one | {"parts": []}, "none", mail.DEFAULT_BODY),
        ({"parts": [{"parts": [part_one]}]}, "nested_only", mail.DEFAULT_BODY),
        (None, "none", mail.DEFAULT_BODY),
        ({"parts": [plain(encode_base64url(b"\xff")), part_two]}, "undecodable", None),
        *(
            (plain(data), "undecodable", None)
            for data in ("Q", "QQ=", "Pz8/", "QUJD\n", "=")
        ),
    ]
    actual = evaluate(
        spark,
        PAYLOAD_SCHEMA,
        [case[0] for case in cases],
        mail.extract_text_body(col("payload")),
    )
    assert actual == [{"source": source, "text": body} for _, source, body in cases]


def test_parse_recipients_splits_even_inside_quotes(spark):
    headers = ["a@x,b@x, c@x", '"Doe, Jo" <j@x>', "", None]
    assert evaluate(spark, "v string", headers, mail.parse_recipients(col("v"))) == [
        ["a@x,b@x", "c@x"],
        ['"Doe', 'Jo" <j@x>'],
        [],
        [],
    ]


def test_search_domain_is_raw_and_report_domain_is_normalized(spark):
    senders = ["A <a@X.example>", '"a@b" <c@d>', "a@", "nobody", None]
    raw = evaluate(spark, "v string", senders, mail.sender_domain(col("v")))
    assert raw == ["X.example>", 'b" <c@d>', "", None, None]
    normalized = evaluate(
        spark, "v string", senders, mail.extract_sender_domain(col("v"))
    )
    assert normalized == ["x.example", "d", None, None, None]


def test_search_year_ends_at_start_of_december_31(spark):
    dates = [utc(2024, 1, 1), utc(2024, 12, 31), utc(2024, 12, 31, 0, 0, 0, 1), None]
    years = evaluate(spark, "v timestamp", dates, mail.search_year(col("v")))
    assert years == [2024, 2024, None, None]


def test_extract_addresses_finds_non_overlapping_matches_in_linear_time(spark):
    texts = ["A@b_c@D e@@f g@h@i", "x" * 500_000]
    actual = evaluate(spark, "v string", texts, mail.extract_addresses("v"))
    assert actual == [["a@b", "_c@d", "g@h"], []]
