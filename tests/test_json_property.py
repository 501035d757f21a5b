"""The strict JSON parser agrees with Python's json module on generated text."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.functions.jsonparse import with_json_value

SCALARS = (
    st.none() | st.booleans() | st.integers(min_value=-(10**30), max_value=10**30)
    | st.floats(allow_nan=False, allow_infinity=False, width=64) | st.text(max_size=8)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=5), inner, max_size=4),
    max_leaves=12,
)


@st.composite
def texts(draw):
    """A JSON text, sometimes spaced out, sometimes made invalid on purpose for the test."""
    value = draw(VALUES)
    text = json.dumps(value, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 1])))
    pad = draw(st.sampled_from(["", " ", "\n", " \t\r\n "]))
    text = pad + text + pad
    damage = draw(st.sampled_from(["none", "none", "trailing", "cut", "second"]))
    if damage == "trailing":
        text += draw(st.sampled_from([" x", "]", "}", ",1", " 0"]))
    elif damage == "cut" and len(text.strip()) > 1:
        text = text[: draw(st.integers(min_value=1, max_value=len(text.strip()) - 1))]
    elif damage == "second":
        text += draw(st.sampled_from(["[]", "{}", "\n1"]))
    return text


def _python(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts(), min_size=150, max_size=150))
def test_single_value_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i INT, t STRING")
    got = {r.i: r.j for r in with_json_value(df, "t", "v").select("i", F.to_json("v").alias("j")).collect()}
    for i, text in enumerate(batch):
        ok, value = _python(text)
        if not ok:
            assert got[i] is None, text
        else:
            assert got[i] is not None, text
            assert json.loads(got[i]) == value, text
