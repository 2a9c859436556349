"""Chat formatting, web archives and page rendering, on small rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from echotrack.llm import chat, warc
from echotrack.llm.render import render


def test_reply_trees(spark):
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "good </s>\\", 3.0), (1, 3, 1, "assistant", "bad", 0.0), (1, 4, 2, "user", None, None),
            (2, 1, 9, "user", "parent unknown", 1.0), (3, 1, 2, "user", "loop", 1.0), (3, 2, 1, "user", "loop", 1.0), (3, 3, 2, "user", "below", 1.0),
            (1, 2, 1, "assistant", "good </s>\\", 3.0), (4, None, None, None, "no id", 1.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    made = chat.format_reply_trees(messages)
    got = made.select("conv_id", "leaf_id", "branch", chat.read_back(F.col("formatted")).alias("turns"),
                      chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    paths = {(r.conv_id, r.leaf_id): ([(t.role, t.text) for t in r.turns], r.loss, r.branch) for r in got}
    assert paths == {
        (1, 4): ([("user", "hi"), ("assistant", "good </s>\\"), ("user", "")], "good </s>\\", 1),
        (1, 3): ([("user", "hi"), ("assistant", "bad")], "bad", 2),
        (2, 1): ([("user", "parent unknown")], "", 1),
        (4, None): ([("", "no id")], "", 1),
    }
    assert chat.format_reply_trees(messages, branches=1).where("conv_id = 1").count() == 1
    assert chat.format_reply_trees(messages.limit(0)).count() == 0


def test_control_strings_are_reversible(spark):
    texts = ["".join(chat.CONTROL), "\\<|im_end|>\\\\", "<<|im_start|>", "[INST[INST]", "a\\", "", "é\n<|im_sep|>"]
    turns = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(turns).first()
    assert row.loss_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest()
    assert row.turns_sha256 == hashlib.sha256("".join(f"assistant\n{t}\n" for t in texts).encode()).hexdigest()


def test_archives_read_back(spark):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/", long), (3, "http://b/\r\nX: y", long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (7, "u", None), (None, "u", long), (8, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = {r.page_id: r for r in warc.read_archives(warc.archive_pages(pages)).collect()}
    assert len(got) == len(rows)
    for number, _, html in rows:
        data, r = (html or "").encode(), got[number]
        revisit = html == long and number != 3
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == data
    assert warc.read_archives(warc.archive_pages(pages.limit(0))).count() == 0


def test_page_layout():
    page = """<html><head><title>Tab</title><style>p{}</style></head><body><h1>Top</h1><p>One<p>Two <b>bold</b><br>line
        <ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><div hidden>no</div><p style="color:red; display : none">no</p>
        <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><pre>  a\n b</pre>&copy; end"""
    assert render(page) == "Top\n\nOne\n\nTwo bold\nline\n\n- a\n- b\n  3. x\n  4. y\n\nName       Qty\napple pie  3\n\n  a\n b\n\n© end"


def test_odd_pages():
    assert [render(x) for x in (None, "", "  ", "a < b", "<p>", "</div>x")] == ["", "", "", "a < b", "", "x"]
    assert render("<div>" * 5000 + "deep") == "deep"


def test_head_left_open():
    head = "<html><head><meta charset=utf-8><title>Tab</title><script>x()</script>\n"
    assert render(head + "<body>Intro <b>bold</b><p>Text") == "Intro bold\n\nText"
    assert render(head + "<body><app-root><div>One</div><p>Two</p></app-root>") == "One\n\nTwo"
    assert render(head + "<span>One</span> two") == "One two"
    assert render(head + "Bare text<style>p{}</style><p>Two") == "Bare text\n\nTwo"
    assert render(head + "<noscript><p>no</p></noscript><link rel=icon></head><body>Yes") == "Yes"


def test_deeply_nested_pages():
    for tag in ("div", "span"):
        deep = f"<{tag}>" * 400
        assert render(deep + "One<script>x()</script><b style='display:none'>no<i>no</i></b> two") == "One two"
        assert render("<div hidden>no" + deep + "no" + f"</{tag}>" * 400 + "no</div>Yes") == "Yes"
        assert render("<section hidden>" + deep + "<section>no</section>no</section>Yes") == "Yes"
        assert render(deep + "<div>One</div>two<p>Three</p>four") == "One\ntwo\n\nThree\n\nfour"
    cells = "<table><tr><td>a<td>b<tr><td>cc<td>d</table>"
    assert render("<div>" * 500 + cells + "end") == render(cells + "end")
    assert render("<div>" * 500 + "<blockquote>Quoted") == "    Quoted"
    lists = "<ul><li>" * 250 + "deep"
    assert render(lists) == "- " * 250 + "deep"
    for tag in ("div", "table", "ul", "li", "caption", "td", "blockquote"):
        assert render(f"<{tag}>" * 5000 + "deep").strip(" -\n") == "deep"


def test_cells_over_several_rows():
    assert render("<table><tr><td rowspan=2>Alpha<td>b<tr><td>c</table>") == "Alpha  b\n       c"
    assert render("<table><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>") == "a  b  c\nd     e\nf     g"
    assert render("<table><tbody><tr><td rowspan=9>a<td>b<tbody><tr><td>c<td>d</table>") == "a  b\nc  d"
    assert render("<table><tr><td colspan=2 rowspan=2>wide<td>b<tr><td>c<tr><td>1<td>2<td>3</table>") == "wide  b\n      c\n1  2  3"


def test_form_fields_and_reversed_lists():
    assert render('Find<input type=submit value="Search"><input type=hidden value=no><input type=checkbox value=no>now') == "Find Search now"
    assert render("<ol reversed><li>a<li>b<li value=7>c<li>d</ol>") == "4. a\n3. b\n7. c\n6. d"


def test_archive_folder_is_a_full_path(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    assert warc.archive_pages(pages, str(tmp_path / "warc")).first().path.startswith("file:/")
