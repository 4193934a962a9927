"""Random basket texts: the Spark parser agrees with a strict plain-Python parser."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeledger.operators import baskets as ops
from tests import brute
from tests.compare import canonical, spark_rows

KEYS = st.one_of(
    st.integers(min_value=0, max_value=40).map(str),
    st.integers(min_value=0, max_value=40).map(lambda n: f"0{n}"),
    st.sampled_from(["a", "", "1a", "99999999999999999999", "-1"]),
)
# Keys as they appear in the text; some spell a digit as a JSON escape.
RAW_KEYS = st.one_of(
    KEYS.map(lambda k: json.dumps(k)),
    st.sampled_from(['"\\u0031"', '"1\\u0030"', '"\\u0041"', '"\\u00307"']),
)
NUMBERS = st.one_of(
    st.integers(min_value=-5, max_value=12).map(str),
    st.sampled_from(["2.5", "-2.5", "0.49", "1e1", "2E-1", "3000000000", "-0", "1.0e2"]),
)
VALUES = st.one_of(NUMBERS, NUMBERS, st.sampled_from(['"2"', "null", "true", "[1]", '{"a": 1}']))
SPACE = st.sampled_from(["", " ", "\n", "\t", "  "])


@st.composite
def basket_text(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "null", "array", "truncated", "junk"]))
    if kind == "null":
        return None
    if kind == "array":
        return "[1, 2]"
    if kind == "junk":
        return draw(st.sampled_from(["", "{", "}", "nope", '{"1": 1} x', "{,}"]))
    entries = draw(st.lists(st.tuples(RAW_KEYS, VALUES), max_size=5))
    sp = draw(SPACE)
    body = ("," + sp).join(f"{k}{sp}:{sp}{v}" for k, v in entries)
    text = f"{sp}{{{sp}{body}{sp}}}{sp}"
    if kind == "truncated" and text:
        text = text[: max(1, len(text) - 2)]
    return text


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(basket_text(), min_size=1, max_size=25))
def test_random_baskets_match_plain_parser(spark, texts):
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    requests = spark.createDataFrame(
        [(rid, None, "addr", text, None) for rid, text in rows],
        "request_id bigint, customer_id bigint, shipping_address string, basket string, received_at timestamp_ntz",
    )
    got = canonical(spark_rows(ops.explode_baskets(requests)))
    want = canonical(brute.explode([{"request_id": rid, "basket": text} for rid, text in rows]))
    assert got == want
