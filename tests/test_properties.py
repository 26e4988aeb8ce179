"""Property tests on generated text: tokens, keyword flag, file round trips, XML parse."""

import re
import xml.etree.ElementTree as ET

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from starloom.functions import text
from starloom.functions.xml_records import parse_record

SEPARATORS = " \t\n\x0b\x0c\r"
# Generated review-like text: words around the keyword, separators, no-break
# spaces, punctuation, quotes, backslashes and a few non-ASCII letters.
PIECES = st.sampled_from(
    ["good", "GOOD", "Good", "goods", "good.", "a", "not", "the", "x", " ", ",", '"', "\\", "é", "Ω", "\\N", ""]
    + list(SEPARATORS)
)
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=12).map("".join))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def model_tokens(s):
    """Plain-Python statement of the token rules."""
    if s is None:
        return None
    low = s.lower()
    if not re.search("[ \t\n\x0b\x0c\r]", low):
        return [low]
    parts = re.split("[ \t\n\x0b\x0c\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=60))
def test_tokens_and_flag_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select(
        "i", text.tokenize(F.col("s")).alias("t"), text.positive_flag(F.col("s")).alias("f")
    ).collect()
    for r in rows:
        expected = model_tokens(texts[r.i])
        assert r.t == expected, repr(texts[r.i])
        assert r.f == int(expected is not None and "good" in expected), repr(texts[r.i])


NAMES = st.sampled_from(["log", "rating", "x", "l"])
VALUES = st.text(alphabet=st.sampled_from(list("ab 4<>&\"'\t\n;#")), max_size=6)


@st.composite
def xmlish(draw):
    """Strings that are often, but not always, well-formed XML."""
    def element(depth):
        name = draw(NAMES)
        attrs = "".join(
            f' {k}="{draw(VALUES)}"' for k in draw(st.lists(st.sampled_from(["id", "date", "device"]), max_size=3))
        )
        if depth > 2 or draw(st.booleans()):
            return f"<{name}{attrs}/>"
        inner = "".join(
            draw(st.one_of(VALUES, st.just("&amp;"))) if draw(st.booleans()) else element(depth + 1)
            for _ in range(draw(st.integers(0, 3)))
        )
        return f"<{name}{attrs}>{inner}</{name}>"

    body = element(0)
    return draw(st.sampled_from(["", " ", "\n"])) + body + draw(st.sampled_from(["", " ", "junk", "<x/>"]))


def _etree_rating(s):
    try:
        root = ET.fromstring(s.strip(" \t\r\n"))
    except ET.ParseError:
        return "malformed", None
    child = next((c for c in root if c.tag == "rating"), None)
    return root.tag, (child.text or None) if child is not None else None


@settings(max_examples=400, deadline=None)
@given(xmlish())
def test_record_parse_agrees_with_elementtree(s):
    got = parse_record(s)
    root, rating = _etree_rating(s)
    if root == "malformed":
        assert got["status"] == "malformed", s
    else:
        assert got["status"] == "ok" and got["root"] == root, s
        assert got["rating"] == rating, s
