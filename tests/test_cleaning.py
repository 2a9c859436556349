"""Cleaning raw posts into flat posts, and the validation reasons."""

import json

from pyspark.sql import functions as F

from echotrack.functions import text as T
from echotrack.plans import ingest
from echotrack.sources import feeds as FD


def classify(spark, values):
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id BIGINT, value STRING")
    return {r.msg_id: r for r in ingest.classify_raw(FD.parse_raw(feed)).collect()}


def post(text, name="Oslo", cc="NO", ts="1772452800000"):
    body = {"created_at": "x", "text": text, "timestamp_ms": ts, "place": {"name": name, "country_code": cc}}
    return json.dumps(body, ensure_ascii=False)


def test_hashtags_and_rejects(spark):
    rows = classify(spark, [
        post("a #One, b #two#three #two"),
        post("# spaced tag"),
        post("http://e.x/p#frag y"),
        post("none"),
        post("tail #"),
        post("a ##b"),
        post("go #日本"),
        post("x", name="São Paulo", cc="BR"),
        json.dumps({"text": "x", "place": None, "timestamp_ms": "1"}),
        json.dumps({"text": "x", "place": {"name": "A", "country_code": "B"}}),
        "{bad",
    ])
    assert rows[0].hashtags == ["One,", "two", "three", "two"]
    assert rows[1].hashtags == ["spaced"]
    assert rows[2].hashtags == ["frag"]
    assert rows[3].reason == "kept" and rows[3].hashtags == []
    assert [rows[i].reason for i in (4, 5, 6)] == ["bare_hash"] * 3
    assert rows[7].place == "So Paulo, BR"
    assert rows[8].reason == "missing_place"
    assert rows[9].reason == "missing_time"
    assert rows[10].reason == "malformed"


def test_time_is_kept_as_text(spark):
    rows = classify(spark, [post("a", ts="0017"), json.dumps({"text": "a", "timestamp_ms": 1772452800001,
                                                              "place": {"name": "A", "country_code": "B"}})])
    assert rows[0].time == "0017"
    assert rows[1].time == "1772452800001"


def test_parse_marks_types(spark):
    # made-up messages of every shape the feed can carry
    values = ['[1]', '"s"', '{"text": 5}', '{"text": "t", "created_at": null}', '{"delete": {}}', None]
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id BIGINT, value STRING")
    rows = {r.msg_id: r for r in FD.parse_raw(feed).collect()}
    assert [rows[i].is_object for i in range(6)] == [False, False, True, True, True, False]
    assert rows[2].text is None
    assert rows[3].has_created_at and rows[3].text == "t"
    assert not rows[4].has_created_at


def test_token_and_word_patterns(spark):
    df = spark.createDataFrame([("Rain, rain #Rain rainy o'clock U.S. a..b hail-snow café 1,000\tx\u000by",)], "t STRING")
    r = df.select(T.tokens("t").alias("tok"), T.words("t").alias("w")).first()
    assert r.tok == ["rain", "rain", "rain", "rainy", "o'clock", "u.s", "a", "b", "hail", "snow", "café", "1", "000",
                     "x", "y"]
    assert r.w == ["Rain,", "rain", "#Rain", "rainy", "o'clock", "U.S.", "a..b", "hail-snow", "café", "1,000", "x", "y"]


def test_trim_line(spark):
    df = spark.createDataFrame([(" the \r",), ("\t#\n",), ("   ",)], "l STRING")
    assert [r.x for r in df.select(T.trim_line("l").alias("x")).collect()] == ["the", "#", ""]


def test_contains_any_is_case_sensitive(spark):
    df = spark.createDataFrame([("Rain",), ("rainy",), ("a Storm",)], "t STRING")
    got = [r.t for r in df.where(T.contains_any("t", ["rain", "Storm"])).collect()]
    assert got == ["rainy", "a Storm"]


def test_archive_tree_is_cleaned_and_rerun_replaces(spark, tmp_path):
    root = tmp_path / "archive"
    (root / "posts_live" / "2026-03-02").mkdir(parents=True)
    (root / "posts_replay" / "2026-03-03").mkdir(parents=True)
    (root / "posts_live" / "2026-03-02" / "a.txt").write_text(post("one #tag") + "\n" + "{cut off" + "\n")
    (root / "posts_replay" / "2026-03-03" / "b.txt").write_text(post("two") + "\n")
    feed = ingest.read_archive_tree(spark, str(root)).withColumn("msg_id", F.monotonically_increasing_id())
    out = str(tmp_path / "out")
    report = ingest.clean_archive(spark, feed, out)
    assert (report["read"], report["kept"], report["rejected"]) == (3, 2, 1)
    again = ingest.clean_archive(spark, feed, out)
    assert again["kept"] == 2
    lines = spark.read.json(out + "/posts")
    assert sorted(r.text for r in lines.collect()) == ["one #tag", "two"]
    assert spark.read.parquet(out + "/rejects").first().reason == "malformed"
    stored = spark.read.json(out + "/report").collect()
    assert [r.asDict() for r in stored] == [{k: report[k] for k in ("read", "kept", "rejected")}]


def test_archive_files_listed_twice_count_twice(spark, tmp_path):
    f = tmp_path / "a.txt"
    f.write_text(post("x") + "\n" + post("y") + "\n")
    got = ingest.read_archive_files(spark, [str(f), str(tmp_path / "a.txt"), str(f)])
    assert got.count() == 6
    assert sorted({r.list_pos for r in got.collect()}) == [1, 2, 3]


def test_only_one_whole_json_object_is_a_post(spark):
    bad = ["", "  ", '{"text":"a"} x', '{"text":"a"} {"text":"b"}', "{'text':'a'}", "5", "[]", '["a"]', "null", None, '{"text":', '{"text":"a"}]', '{"text":"a"} ] x']
    good = ['{"text":"a"}', ' {"text":"a"} ', "{}"]
    rows = [(i, v) for i, v in enumerate(bad + good)]
    parsed = FD.parse_raw(spark.createDataFrame(rows, "msg_id BIGINT, value STRING"))
    assert {r.msg_id for r in parsed.where("is_object").collect()} == set(range(len(bad), len(rows)))
    assert parsed.count() == len(rows)


def test_times_beyond_a_timestamp_are_null(spark):
    values = ["99999999999999999", "12\\n", "1772452800000"]
    rows = [(i, '{"timestamp_ms":"%s"}' % v) for i, v in enumerate(values)]
    parsed = FD.parse_raw(spark.createDataFrame(rows, "msg_id BIGINT, value STRING"))
    assert [r.ts is not None for r in parsed.orderBy("msg_id").collect()] == [False, False, True]
