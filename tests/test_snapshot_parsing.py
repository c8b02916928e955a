"""The malformed documents in this module are synthetic."""

from pyspark.sql.functions import col

from linkmail.functions.snapshots import parse_snapshot
from tests.support import evaluate, rows, table

FORMATS = {
    '\u3000{"tabs": []}\n': "envelope",
    '{"tabs": [null], "groups": null, "unknown": {"a": [1]}}': "envelope",
    '{"tabs": [1, {"id": "x"}], "groups": "none"}': "envelope",
    '{"tabs": [], "tabs": [{"url": "a"}]}': "envelope",
    "[{}]": "tab_array",
    "[]": "url_list",
    '["a", "\\"]", ""]': "url_list",
    "": "text",
    '"quoted"': "text",
    "null": "text",
    "{}": None,
    '{"Tabs": []}': None,
    '{"tabs": "[]"}': None,
    '{"tabs": ""}': None,
    '{"tabs": {}}': None,
    "{'tabs': []}": None,
    '{"tabs": [],}': None,
    '{"tabs": [], "x": NaN}': None,
    '{"tabs": [{"url": "a"}]': None,
    '{"tabs": [{"url": "a"}], "groups": [{"name": oops}]}': None,
    '{"tabs": []} trailing': None,
    '{"tabs": []}{"tabs": []}': None,
    '{"tabs": []}, {"tabs": []}': None,
    '{"tabs": []}]}': None,
    '{"tabs":[{"title":"t","url":"u"}]},null]} junk': None,
    '{"tabs": []}], "pair": [{"tabs": []}': None,
    '{"tabs": [], "groups": "x", "k": 1, "k": 2}': "envelope",
    '[{"url": "b"}, "{}"]': None,
    '["a", {"url": "b"}]': None,
    '[{"url": "b"}, ""]': None,
    '["a", null]': None,
    "[{}, null]": None,
    "[1]": None,
    "[[]]": None,
    '["a" "b"]': None,
    '["a",]': None,
}


def test_parse_snapshot_detects_format(spark):
    actual = evaluate(spark, "v string", FORMATS, parse_snapshot(col("v"))["format"])
    assert dict(zip(FORMATS, actual)) == FORMATS
