"""Properties over generated inputs: the ERP date codec round-trips, and
duplicate cancelling keeps exactly the rows that occur once."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebook.functions import date_code, decode_date, decode_date_time, time_code
from pricebook.operators import relational

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
STAMPS = st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2899, 12, 31, 23, 59, 59)),
                  min_size=1, max_size=40)
EDGES = [dt.datetime(2000, 2, 29, 23, 59, 59), dt.datetime(2100, 12, 31, 0, 0, 0), dt.datetime(1999, 12, 31, 12, 0, 0),
         dt.datetime(2024, 12, 31, 23, 59, 59), dt.datetime(1900, 1, 1, 0, 0, 0)]


@SETTINGS
@given(stamps=STAMPS)
def test_date_and_time_codes_round_trip(spark, stamps):
    rows = [(s,) for s in stamps + EDGES]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = df.select("ts", date_code("ts").alias("d"), time_code("ts").alias("t"))
    back = out.select("ts", "d", decode_date("d").alias("day"), decode_date_time("d", "t").alias("back")).collect()
    for r in back:
        assert r.back == r.ts.replace(microsecond=0)
        assert r.day == dt.datetime.combine(r.ts.date(), dt.time())
        assert r.d == (r.ts.year - 1900) * 1000 + r.ts.timetuple().tm_yday


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 3) | st.none()), max_size=30))
def test_drop_all_duplicates_keeps_rows_seen_once(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    got = collections.Counter(tuple(r) for r in relational.drop_all_duplicates(df).collect())
    seen = collections.Counter(rows)
    assert got == collections.Counter({r: 1 for r, n in seen.items() if n == 1})
    assert df.where(F.lit(False)).transform(relational.drop_all_duplicates).count() == 0
