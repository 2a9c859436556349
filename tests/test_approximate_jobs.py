"""Approximate jobs on the stored tables stay within their stated error."""

import os

import pytest

from echotrack.plans import expected_sql, sketches
from echotrack.plans.sql_parts import CLEAN_MATCHES, CLEAN_POSTS, TERMS, TOKEN, with_ctes
from tests.compare import duck

EXACT_PLACES = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """
SELECT m.word, count(DISTINCT lower(p.place)) FROM matches m JOIN cp p USING (msg_id) GROUP BY m.word"""

EXACT_USERS = with_ctes(TERMS) + f""",
v AS (SELECT row_number() OVER () AS rid, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
up AS (
  SELECT rid, j ->> '$.text' AS text, j ->> '$.user.id_str' AS user_id FROM v
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' AND json_type(j, '$.user.id_str') = 'VARCHAR'
),
tok AS (SELECT DISTINCT rid, unnest(regexp_extract_all(lower(text), {TOKEN})) AS tok FROM up),
m AS (SELECT DISTINCT p.rid, t.word FROM tok p JOIN term_tok t USING (tok))
SELECT m.word, count(DISTINCT up.user_id) FROM m JOIN up USING (rid) GROUP BY m.word"""

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    for job, sql, col in [(sketches.approx_distinct_places, EXACT_PLACES, "places"),
                          (sketches.approx_distinct_users, EXACT_USERS, "users")]:
        exact = dict(con.sql(sql).fetchall())
        got = {r.word: r[col] for r in job(spark, data_dir).collect()}
        assert set(got) == set(exact)
        for word, n in exact.items():
            assert abs(got[word] - n) <= 0.1 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    exact = {(w, n): c for w, n, c in con.sql(expected_sql.WORD_COOCCURRENCE_SQL).fetchall()}
    posts = dict(con.sql(expected_sql.TERM_MATCH_COUNTS_SQL).fetchall())
    got = {(r.word, r.neighbour): r["count"] for r in sketches.approx_top_connections(spark, data_dir).collect()}
    for (w, n), c in exact.items():
        total = posts[w]
        if c >= 0.02 * total:
            assert (w, n) in got
        if c < 0.01 * total:
            assert (w, n) not in got
        if (w, n) in got:
            assert c <= got[(w, n)] <= c + 0.005 * total
    assert set(got) <= set(exact)


def test_analyzer_matching_agrees_on_plain_words(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    by_pattern = {tuple(r) for r in duck(data_dir).sql(expected_sql.TERM_MATCHES_SQL).fetchall()}
    by_analyzer = {(r.msg_id, r.word) for r in sketches.analyzer_exact_matching(spark, data_dir).collect()}
    plain = {p for p in by_pattern if p[1].isalpha()}
    assert plain <= by_analyzer
