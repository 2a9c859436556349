"""Building blocks of the SQL statements (DuckDB dialect) that the plans are
tested against. Each block is a common table expression over the stored
tables, registered as views under their table names."""

# Search tokens, whitespace-separated words and hashtags, as in echotrack.functions.text.
TOKEN_RE = r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*"
WORD_RE = r"[^ \t\n\x0B\f\r]+"
HASHTAG_RE = r"#[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r#]+)"
BARE_HASH_RE = r"#[ \t\n\x0B\f\r]*(#|$)"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKEN = _q(TOKEN_RE)
WORD = _q(WORD_RE)
HASHTAG = _q(HASHTAG_RE)
BARE_HASH = _q(BARE_HASH_RE)

# Usable pre-cleaned posts: JSON objects with string text and string place.
CLEAN_POSTS = f"""
cf0 AS (SELECT msg_id, received_at, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM clean_feed),
cf AS (SELECT * FROM cf0 WHERE json_type(j) = 'OBJECT'),
cp AS (
  SELECT msg_id, received_at, value, j ->> '$.text' AS text, j ->> '$.place' AS place, j
  FROM cf WHERE json_type(j, '$.text') = 'VARCHAR' AND json_type(j, '$.place') = 'VARCHAR'
)"""

# Raw posts with text, place name and country code; rid tells repeated rows apart.
RAW_POSTS = f"""
pf0 AS (
  SELECT row_number() OVER () AS rid, msg_id, topic, received_at, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed
),
pf AS (SELECT * FROM pf0 WHERE json_type(j) = 'OBJECT'),
rp AS (
  SELECT rid, msg_id, received_at, j ->> '$.text' AS text,
         lower(regexp_replace(j ->> '$.place.name', '[^\\x00-\\x7F]', '', 'g') || ', ' ||
               regexp_replace(j ->> '$.place.country_code', '[^\\x00-\\x7F]', '', 'g')) AS place, j
  FROM pf
  WHERE json_type(j, '$.text') = 'VARCHAR' AND json_type(j, '$.place.name') = 'VARCHAR'
    AND json_type(j, '$.place.country_code') = 'VARCHAR'
)"""

TERMS = f"""
terms AS (SELECT DISTINCT word FROM tracked_terms WHERE word IS NOT NULL),
term_tok AS (SELECT DISTINCT word, unnest(regexp_extract_all(lower(word), {TOKEN})) AS tok FROM terms)"""

STOP = """
stop AS (
  SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS word FROM stop_words
  WHERE length(trim(line, ' ' || chr(9) || chr(13) || chr(10))) > 0
)"""

# (msg_id, word) matches of the pre-cleaned posts, once per pair.
CLEAN_MATCHES = f"""
post_tok AS (SELECT DISTINCT msg_id, unnest(regexp_extract_all(lower(text), {TOKEN})) AS tok FROM cp),
matches AS (SELECT DISTINCT p.msg_id, t.word FROM post_tok p JOIN term_tok t USING (tok))"""

# (rid, word) matches of the raw posts, once per pair.
RAW_MATCHES = f"""
raw_tok AS (SELECT DISTINCT rid, unnest(regexp_extract_all(lower(text), {TOKEN})) AS tok FROM rp),
raw_matches AS (SELECT DISTINCT p.rid, t.word FROM raw_tok p JOIN term_tok t USING (tok))"""

# Distinct lower-cased words of each pre-cleaned post, stop words removed.
CLEAN_NEIGHBOURS = f"""
nb AS (
  SELECT DISTINCT msg_id, unnest(regexp_extract_all(lower(text), {WORD})) AS neighbour FROM cp
),
nbs AS (SELECT * FROM nb WHERE neighbour NOT IN (SELECT word FROM stop))"""

# Folded totals of the delta log.
FOLDED = """
once AS (
  SELECT run_id, batch_id, target, word, key, max(delta) AS delta, max(batch_ts) AS batch_ts
  FROM count_writes WHERE key IS NOT NULL GROUP BY ALL
),
totals AS (
  SELECT target, word, key, sum(delta)::BIGINT AS count, max(batch_ts) AS last_write FROM once GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target, word ORDER BY count DESC, key DESC) AS rank FROM totals
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"
