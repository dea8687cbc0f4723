"""Decoding rules on hand-built records (all made up for the test)."""

from changeflow.operators import changelog as L
from changeflow.operators.quality import rejected_records
from changeflow.schemas import ACTIVITY_FIELDS, ACTIVITY_LOG_FIELDS, USER_FIELDS
from tests.messages import ACTIVITY_TOPIC, USER_TOPIC, Topic, activity, envelope, user


def _users(spark):
    t = Topic(USER_TOPIC)
    good = envelope("c", "user", after=user(1, 1980, "Köln", "female"), pos=10)
    t.add(good)                                                                     # 0 insert
    t.add(envelope("r", "user", after=user(2, 1990, "Ulm", "male"), snapshot="true"))  # 1 snapshot read
    t.add(envelope("u", "user", before=user(1, 1980, "Köln", "female"),
                   after=user(1, 1981, "Bonn", "female"), pos=20))                  # 2 update
    t.add(envelope("d", "user", before=user(2, 1990, "Ulm", "male"), pos=30))       # 3 delete
    t.add(None)                                                                     # 4 tombstone
    t.add(b"")                                                                      # 5 empty
    t.add(good[:-40])                                                               # 6 truncated
    t.add(good[:-2] + b"\xff\xfe}}")                                                # 7 invalid UTF-8
    t.add(b'{"ts_ms": 1, "status": "heartbeat"}')                                   # 8 no payload
    t.add(envelope("c", "user", after={"id": 3, "birth_year": "n/a", "location": 12.5, "gender": True}))  # 9
    t.add(envelope("c", "user", after={"id": 4, "birth_year": 3000000000, "location": {"x": 1},
                                       "gender": "male", "home_gym": "Nord"}))       # 10
    t.add(good + b" trailing")                                                      # 11 trailing garbage
    t.add(b"{'payload': {'after': {'id': 5}}}")                                     # 12 single quotes
    t.add(envelope("x", "user", after=user(6, 2000, "Ulm", "male")))                # 13 unknown op
    t.add(envelope("c", "user", after=None))                                        # 14 insert without image
    t.add(b'{"payload": [1, 2]}')                                                   # 15 payload not an object
    t.add(b"[1, 2]")                                                                # 16 not an object
    return t.frame(spark)


def test_decoded_images(spark):
    decoded = L.decode_images(_users(spark), USER_FIELDS, ["offset"]).collect()
    assert sorted(r.offset for r in decoded) == [0, 1, 2, 9, 10, 13]
    rows = {r.offset: r for r in decoded}
    assert (rows[2].id, rows[2].birth_year, rows[2].location) == (1, 1981, "Bonn")
    rows = {r.id: r for r in decoded}
    # a mistyped int is null, a number or boolean read into a string gives its text
    assert (rows[3].birth_year, rows[3].location, rows[3].gender) == (None, "12.5", "true")
    # out-of-range int and an object in a string field are null; unknown fields are dropped
    assert (rows[4].birth_year, rows[4].location, rows[4].gender) == (None, None, "male")


def test_change_log_rows(spark):
    log = L.change_log(_users(spark), USER_FIELDS).collect()
    offsets = sorted(r.offset for r in log)
    # every record with a JSON object payload, whatever its op or images
    assert offsets == [0, 1, 2, 3, 9, 10, 13, 14]
    d = [r for r in log if r.offset == 3][0]
    assert (d.op, d.before_id, d.after_id, d.before_location) == ("d", 2, None, "Ulm")


def test_reject_reasons(spark):
    got = {r.offset: r.reason for r in rejected_records(_users(spark), USER_FIELDS).collect()}
    assert got == {
        5: "unparsable", 6: "unparsable", 7: "unparsable", 11: "unparsable", 12: "unparsable", 16: "unparsable",
        8: "no_payload", 15: "no_payload",
        13: "bad_envelope", 14: "bad_envelope",
        9: "bad_field", 10: "bad_field",
    }


def test_raw_bytes_kept(spark):
    frame = _users(spark)
    raw = {r.offset: bytes(r.raw) for r in rejected_records(frame, USER_FIELDS).collect()}
    src = {r.offset: bytes(r.value) for r in frame.collect() if r.value is not None}
    assert all(raw[o] == src[o] for o in raw)


def test_activity_datetime_is_wall_clock(spark):
    t = Topic(ACTIVITY_TOPIC)
    # 2026-03-05 07:08:09 as epoch milliseconds of the wall-clock reading
    t.add(envelope("c", "activity", after=activity(1, 7, "yoga", 2, 30, 1772694489000)))
    t.add(envelope("c", "activity", after=activity(2, 7, "yoga", 2, 30)))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = {r.after_id: r.after_datetime for r in L.change_log(t.frame(spark), ACTIVITY_LOG_FIELDS).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(rows[1]) == "2026-03-05 07:08:09" and rows[2] is None
    images = L.decode_images(t.frame(spark), ACTIVITY_FIELDS).columns
    assert "datetime" not in images


def test_json_white_space_around_the_object(spark):
    t = Topic(USER_TOPIC)
    body = envelope("c", "user", after=user(1, 1980, "Ulm", "male"))
    t.add(b"\n\t " + body + b"\r\n")
    t.add(b"\n" + body + b"\n x")
    got = L.decode_images(t.frame(spark), USER_FIELDS, ["offset"]).collect()
    assert [r.offset for r in got] == [0]
    reasons = {r.offset: r.reason for r in rejected_records(t.frame(spark), USER_FIELDS).collect()}
    assert reasons == {1: "unparsable"}


def test_only_one_object_may_stand_in_a_value(spark):
    t = Topic(USER_TOPIC)
    body = envelope("c", "user", after=user(1, 1980, "Ulm", "male"))
    for more in (b"", b"}", b' {"a":1}', b"," + body, b"] " + body, body, b"]}"):
        t.add(body + more)
    assert [r.offset for r in L.decode_images(t.frame(spark), USER_FIELDS, ["offset"]).collect()] == [0]
    reasons = {r.offset: r.reason for r in rejected_records(t.frame(spark), USER_FIELDS).collect()}
    assert reasons == dict.fromkeys(range(1, 7), "unparsable")


def test_numbers_in_text_fields_keep_their_text(spark):
    t = Topic(USER_TOPIC)
    sent = ["12.50", "1e3", "1.0", "-0.10", "7", "123456789012345678901234567890"]
    for i, number in enumerate(sent):
        # the gender holds text that looks like a member with a number
        t.add(envelope("u", "user", before=user(i, 1980, "9.90", "x"), after=user(i, 1980, "PLACE", 'a \\": 1.50, "b')).replace(b'"PLACE"', number.encode()))
    rows = L.change_log(t.frame(spark), USER_FIELDS).orderBy("offset").collect()
    assert [r.after_location for r in rows] == sent
    assert {r.before_location for r in rows} == {"9.90"} and {r.after_gender for r in rows} == {'a \\": 1.50, "b'}


def test_strict_json(spark):
    t = Topic(USER_TOPIC)
    body = envelope("c", "user", after=user(1, 1980, "Ulm", "male"))
    t.add(body)
    t.add(body + b',null],{"x":1}')  # made up to close the list that the parser puts around a value
    t.add(body + b',{"_end":"0"}],{"x":1}')
    t.add(body.replace(b"1980", b"NaN"))
    t.add(body.replace(b"1980", b"-Infinity"))
    assert [r.offset for r in L.decode_images(t.frame(spark), USER_FIELDS, ["offset"]).collect()] == [0]
    assert [r.offset for r in L.change_log(t.frame(spark), USER_FIELDS).collect()] == [0]
    reasons = {r.offset: r.reason for r in rejected_records(t.frame(spark), USER_FIELDS).collect()}
    assert reasons == dict.fromkeys(range(1, 5), "unparsable")
