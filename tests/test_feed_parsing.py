"""Which payloads parse, and what their fields then hold.  All payloads are made up."""

from __future__ import annotations

import json

import pytest
from ballotspark.plans.feed import feed_payload_profile
from ballotspark.schema import FEED_SCHEMA

FINE = ['{"_id":"a"}', ' {"_id":"a"}\n', '{}', '{"x":"}] {"}', '{"x":[{}]}', '{"voter":null}']
BROKEN = ['{"_id":"a"}] junk', '{"_id":"a"}} junk', '{"_id":"a"}]', '{"_id":"a"}}', '{"_id":"a"} {}', '{"_id":"a"},{"_id":"b"}',
          '{"_id":"a"}}{', '{"_id":"a"', '[]', '"a"', '1', 'null', '', '{"year":01.5}', '{"_id":"a"},"w":{}', '{"_id":"a"}],[{}']


def _feed(spark, payloads):
    return spark.createDataFrame([(i, 0, None, None, p) for i, p in enumerate(payloads)], FEED_SCHEMA)


def test_profile_of_odd_payloads(spark):
    """Deep nesting, half a surrogate pair in a key, and a number of 5,000 digits."""
    deep = '{"d":' * 2000 + "1" + "}" * 2000
    payloads = [deep, '{"\\ud800":1}', '{"n":' + "7" * 5000 + "}", '{"n":NaN}', "[1]", None]
    got = {r.path: r for r in feed_payload_profile(_feed(spark, payloads)).collect()}
    assert len(got) == 2002 and got["?"].kind_number == 1 and got["n"].kind_number == got["n"].present == 1
    assert got[".".join(["d"] * 1999)].kind_object == 1 and json.loads(deep)
