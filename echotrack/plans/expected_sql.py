"""SQL (DuckDB dialect) stating what each job returns, over the stored tables
registered as views under their names. The test suite runs each statement
next to the Spark plan and compares the results row for row."""

from echotrack.plans.sql_parts import (
    BARE_HASH,
    CLEAN_MATCHES,
    CLEAN_NEIGHBOURS,
    CLEAN_POSTS,
    FOLDED,
    HASHTAG,
    RAW_MATCHES,
    RAW_POSTS,
    STOP,
    TERMS,
    TOKEN,
    WORD,
    with_ctes,
)

TERM_MATCHES_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + "SELECT msg_id, word FROM matches"

MATCHING_POSTS_SQL = (
    with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES)
    + "SELECT msg_id, count(*)::INTEGER AS terms FROM matches GROUP BY msg_id"
)

TERM_MATCH_COUNTS_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """
SELECT t.word, count(m.msg_id)::BIGINT AS posts FROM terms t LEFT JOIN matches m USING (word) GROUP BY t.word"""

WORD_COOCCURRENCE_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES, STOP, CLEAN_NEIGHBOURS) + """
SELECT m.word, n.neighbour, count(*)::BIGINT AS count FROM matches m JOIN nbs n USING (msg_id) GROUP BY ALL"""

PLACE_COUNTS_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """
SELECT m.word, lower(p.place) AS place, count(*)::BIGINT AS count FROM matches m JOIN cp p USING (msg_id) GROUP BY ALL"""

STORED_HASHTAG_COOCCURRENCE_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """,
tags AS (
  SELECT msg_id, unnest(CASE WHEN json_type(j, '$.hashtags') = 'ARRAY'
                             THEN (j -> '$.hashtags')::VARCHAR[] END) AS tag FROM cp
)
SELECT m.word, t.tag, count(*)::BIGINT AS count FROM matches m JOIN tags t USING (msg_id) GROUP BY ALL"""

NEIGHBOUR_REACH_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES, STOP, CLEAN_NEIGHBOURS) + """
SELECT m.word, count(DISTINCT m.msg_id)::BIGINT AS posts, count(DISTINCT n.neighbour)::BIGINT AS neighbours
FROM matches m LEFT JOIN nbs n USING (msg_id) GROUP BY m.word"""

TERM_DAILY_MATCHES_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """,
timed AS (
  SELECT msg_id, CASE WHEN regexp_full_match(j ->> '$.time', '[0-9]+')
                      THEN make_timestamp(TRY_CAST(j ->> '$.time' AS BIGINT) * 1000) END AS ts FROM cp
)
SELECT m.word, CAST(ts AS DATE) AS day, count(*)::BIGINT AS posts
FROM matches m JOIN timed USING (msg_id) WHERE ts IS NOT NULL GROUP BY ALL"""

PLACE_TOP_TERMS_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """,
c AS (SELECT lower(p.place) AS place, m.word, count(*)::BIGINT AS posts FROM matches m JOIN cp p USING (msg_id) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY place ORDER BY posts DESC, word ASC)::INTEGER AS rank FROM c)
SELECT place, word, posts, rank FROM r WHERE rank <= 5"""

TERM_PAIR_OVERLAP_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """
SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS posts
FROM matches a JOIN matches b ON a.msg_id = b.msg_id AND a.word < b.word GROUP BY ALL"""

MATCHES_SINCE_REGISTRATION_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """,
reg AS (SELECT word, min(registered_at) AS registered_at FROM tracked_terms GROUP BY word)
SELECT m.msg_id, m.word FROM matches m JOIN cp p USING (msg_id) JOIN reg r USING (word)
WHERE p.received_at >= r.registered_at"""

BATCH_WORD_DELTAS_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES, STOP, CLEAN_NEIGHBOURS) + """,
reg AS (SELECT word, min(registered_at) AS registered_at FROM tracked_terms GROUP BY word)
SELECT make_timestamp((epoch_us(p.received_at) // 5000000) * 5000000) AS batch_start, m.word, n.neighbour,
       count(*)::BIGINT AS count
FROM matches m JOIN cp p USING (msg_id) JOIN reg r USING (word) JOIN nbs n USING (msg_id)
WHERE p.received_at >= r.registered_at GROUP BY ALL"""

HOURLY_WORD_COOCCURRENCE_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES, STOP, CLEAN_NEIGHBOURS) + """,
timed AS (
  SELECT msg_id, CASE WHEN regexp_full_match(j ->> '$.time', '[0-9]+')
                      THEN make_timestamp(TRY_CAST(j ->> '$.time' AS BIGINT) * 1000) END AS ts FROM cp
)
SELECT date_trunc('hour', t.ts) AS hour, m.word, n.neighbour, count(*)::BIGINT AS count
FROM matches m JOIN timed t USING (msg_id) JOIN nbs n USING (msg_id) WHERE t.ts IS NOT NULL GROUP BY ALL"""

BACKFILL_NEW_TERMS_SQL = with_ctes(CLEAN_POSTS, STOP, CLEAN_NEIGHBOURS) + f""",
asked AS (
  SELECT unnest(regexp_extract_all(value, {WORD})) AS word, requested_at FROM term_requests
),
fresh AS (
  SELECT word, min(requested_at) AS registered_at FROM asked
  WHERE word NOT IN (SELECT word FROM tracked_terms WHERE word IS NOT NULL) GROUP BY word
),
term_tok AS (SELECT DISTINCT word, unnest(regexp_extract_all(lower(word), {TOKEN})) AS tok FROM fresh),
post_tok AS (SELECT DISTINCT msg_id, unnest(regexp_extract_all(lower(text), {TOKEN})) AS tok FROM cp),
matches AS (SELECT DISTINCT p.msg_id, t.word FROM post_tok p JOIN term_tok t USING (tok))
SELECT m.word, n.neighbour, count(*)::BIGINT AS count
FROM matches m JOIN cp p USING (msg_id) JOIN fresh f USING (word) JOIN nbs n USING (msg_id)
WHERE p.received_at < f.registered_at GROUP BY ALL"""

HASHTAG_COOCCURRENCE_SQL = with_ctes(RAW_POSTS, TERMS, RAW_MATCHES) + f""",
tags AS (
  SELECT rid, unnest(CASE WHEN regexp_matches(lower(text), {BARE_HASH}) THEN []::VARCHAR[]
                          ELSE regexp_extract_all(lower(text), {HASHTAG}, 1) END) AS tag FROM rp
)
SELECT m.word, t.tag, count(*)::BIGINT AS count FROM raw_matches m JOIN tags t USING (rid) GROUP BY ALL"""

ARCHIVE_WORD_COOCCURRENCE_SQL = with_ctes(RAW_POSTS, TERMS, RAW_MATCHES, STOP) + f""",
nb AS (SELECT DISTINCT rid, unnest(regexp_extract_all(lower(text), {WORD})) AS neighbour FROM rp)
SELECT m.word, n.neighbour, count(*)::BIGINT AS count FROM raw_matches m JOIN nb n USING (rid)
WHERE n.neighbour NOT IN (SELECT word FROM stop) GROUP BY ALL"""

ARCHIVE_PLACE_COUNTS_SQL = with_ctes(RAW_POSTS, TERMS, RAW_MATCHES) + """
SELECT m.word, p.place, count(*)::BIGINT AS count FROM raw_matches m JOIN rp p USING (rid) GROUP BY ALL"""

UNPLACED_POST_COUNT_SQL = """
WITH v AS (SELECT CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
pf AS (SELECT j FROM v WHERE json_type(j) = 'OBJECT')
SELECT 'na' AS word, 'na' AS place,
       count(*) FILTER (WHERE coalesce(json_type(j, '$.place.name'), 'NULL') <> 'VARCHAR'
                          OR coalesce(json_type(j, '$.place.country_code'), 'NULL') <> 'VARCHAR')::BIGINT AS count
FROM pf WHERE json_type(j, '$.text') = 'VARCHAR'"""

MERGE_COUNTS_SQL = with_ctes(FOLDED) + "SELECT target, word, key, count, last_write FROM totals"

RANKED_EDGES_SQL = with_ctes(FOLDED) + "SELECT target, word, key, count, rank::INTEGER AS rank FROM ranked"

TOP_CONNECTIONS_SQL = with_ctes(FOLDED) + """
SELECT word, key AS neighbour, count, rank::INTEGER AS rank FROM ranked WHERE target = 'word_edges' AND rank <= 10"""

TOP_PLACES_SQL = with_ctes(FOLDED) + """
SELECT word, key AS place, count, rank::INTEGER AS rank FROM ranked WHERE target = 'places' AND rank <= 10"""

TOP_HASHTAG_CONNECTIONS_SQL = with_ctes(FOLDED.replace("WHERE key IS NOT NULL", "WHERE key IS NOT NULL AND NOT (target = 'hashtag_edges' AND key = 'nohashtags')")) + """
SELECT word, key AS tag, count, rank::INTEGER AS rank FROM ranked WHERE target = 'hashtag_edges' AND rank <= 10"""

LOOKUP_COUNTS_SQL = with_ctes(FOLDED) + "SELECT key, count FROM totals WHERE target = 'word_edges' AND word = 'traffic'"

HOURLY_COUNTS_SQL = """
WITH once AS (
  SELECT run_id, batch_id, target, word, key, max(delta) AS delta, max(batch_ts) AS batch_ts
  FROM count_writes WHERE key IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('hour', batch_ts) AS hour, strftime(date_trunc('hour', batch_ts), '%Y-%m-%d %H') AS hour_label,
       target, word, key, sum(delta)::BIGINT AS count
FROM once GROUP BY ALL"""

MUTUAL_TOP_CONNECTIONS_SQL = with_ctes(FOLDED) + """,
top AS (SELECT word, key, count FROM ranked WHERE target = 'word_edges' AND rank <= 10)
SELECT a.word AS word_a, a.key AS word_b, a.count AS count_ab, b.count AS count_ba
FROM top a JOIN top b ON a.key = b.word AND b.key = a.word WHERE a.word < a.key"""

LOAD_STOP_WORDS_SQL = with_ctes(STOP) + "SELECT word FROM stop"

ACTIVE_TERMS_SQL = """
SELECT word, arg_min(degree, (registered_at, query_id)) AS degree, arg_min(parent, (registered_at, query_id)) AS parent,
       min(registered_at) AS registered_at
FROM tracked_terms WHERE word IS NOT NULL GROUP BY word"""

TERM_ORDER_SQL = """
WITH r AS (SELECT word, min(registered_at) AS registered_at FROM tracked_terms WHERE word IS NOT NULL GROUP BY word)
SELECT word, row_number() OVER (ORDER BY registered_at, word)::INTEGER AS position, registered_at FROM r"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, count(*)::BIGINT AS rows, count(DISTINCT msg_id)::BIGINT AS distinct_ids,
       count(DISTINCT value)::BIGINT AS distinct_values
FROM post_feed GROUP BY topic"""

CLEAN_FEED_REJECTS_SQL = """
WITH v AS (SELECT CASE WHEN json_valid(value) THEN value::JSON END AS j FROM clean_feed),
c AS (
  SELECT CASE
    WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'malformed'
    WHEN coalesce(json_type(j, '$.text'), '') <> 'VARCHAR' THEN 'missing_text'
    WHEN coalesce(json_type(j, '$.place'), '') <> 'VARCHAR' THEN 'missing_place'
    WHEN coalesce(json_type(j, '$.time'), 'NULL') = 'NULL' THEN 'missing_time'
    ELSE 'kept' END AS reason
  FROM v
)
SELECT reason, count(*)::BIGINT AS messages FROM c GROUP BY reason"""

# Why the cleaning step rejects a raw message (first reason wins), or 'kept'.
_RAW_REASON = f"""CASE
    WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'malformed'
    WHEN coalesce(json_type(j, '$.text'), '') <> 'VARCHAR' THEN 'missing_text'
    WHEN coalesce(json_type(j, '$.place.name'), '') <> 'VARCHAR'
      OR coalesce(json_type(j, '$.place.country_code'), '') <> 'VARCHAR' THEN 'missing_place'
    WHEN coalesce(json_type(j, '$.timestamp_ms'), 'NULL') = 'NULL' THEN 'missing_time'
    WHEN regexp_matches(regexp_replace(j ->> '$.text', '[^\\x00-\\x7F]', '', 'g'), {BARE_HASH}) THEN 'bare_hash'
    ELSE 'kept' END"""

REJECT_COUNTS_SQL = f"""
WITH v AS (SELECT CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
c AS (SELECT {_RAW_REASON} AS reason FROM v)
SELECT reason, count(*)::BIGINT AS messages FROM c GROUP BY reason"""

LATE_POST_REPORT_SQL = """
WITH v AS (SELECT topic, received_at, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
p AS (SELECT topic, received_at, j ->> '$.timestamp_ms' AS t FROM v WHERE json_type(j) = 'OBJECT'),
d AS (
  SELECT topic, received_at, epoch_us(received_at) - TRY_CAST(t AS BIGINT) * 1000 AS delay_us FROM p
  WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT topic, date_trunc('hour', received_at) AS hour, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE delay_us >= 3600000000)::BIGINT AS late_posts,
       max(floor(delay_us / 1000))::BIGINT AS max_delay_ms
FROM d GROUP BY ALL"""

RECENT_TERMS_SQL = f"""
WITH a AS (SELECT max(requested_at) AS as_of FROM term_requests),
w AS (
  SELECT unnest(regexp_extract_all(value, {WORD})) AS word, requested_at FROM term_requests, a
  WHERE requested_at > as_of - INTERVAL 600 SECOND AND requested_at <= as_of
)
SELECT word, max(requested_at) AS last_requested_at FROM w GROUP BY word"""

REGISTRY_AS_OF_SQL = f"""
WITH src AS (
  SELECT word, registered_at AS t FROM tracked_terms
  WHERE word IS NOT NULL AND registered_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00'
  UNION ALL
  SELECT unnest(regexp_extract_all(value, {WORD})) AS word, requested_at AS t FROM term_requests
  WHERE requested_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00'
)
SELECT word, min(t) AS registered_at FROM src GROUP BY word"""

TERM_REGISTRATION_JOB_SQL = f"""
WITH src AS (
  SELECT word, registered_at AS t, 0 AS src, query_id AS qid, NULL::BIGINT AS rid, degree, parent
  FROM tracked_terms WHERE word IS NOT NULL
  UNION ALL
  SELECT unnest(regexp_extract_all(value, {WORD})) AS word, requested_at AS t, 1 AS src, NULL AS qid, req_id AS rid,
         CASE WHEN origin = 'expansion' THEN 2 ELSE 1 END AS degree, NULL AS parent
  FROM term_requests
),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY t, src, qid NULLS FIRST, rid NULLS FIRST) AS n FROM src)
SELECT word, degree::INTEGER AS degree, parent, t AS registered_at FROM r WHERE n = 1"""

SECOND_DEGREE_EXPANSION_JOB_SQL = with_ctes(FOLDED) + """,
reg AS (
  SELECT word, arg_min(degree, (registered_at, query_id)) AS degree FROM tracked_terms WHERE word IS NOT NULL GROUP BY word
),
top AS (
  SELECT r.word, r.key FROM ranked r JOIN reg u ON r.word = u.word AND u.degree = 1
  WHERE r.target = 'word_edges' AND r.rank <= 10
)
SELECT key AS word, 2 AS degree, min(word) AS parent FROM top
WHERE key NOT IN (SELECT word FROM reg) GROUP BY key"""

DRILLDOWN_SQL = with_ctes(FOLDED) + """,
reg AS (
  SELECT word, arg_min(degree, (registered_at, query_id)) AS degree FROM tracked_terms WHERE word IS NOT NULL GROUP BY word
),
top AS (SELECT word, key, count, rank FROM ranked WHERE target = 'word_edges' AND rank <= 10)
SELECT a.word, a.key AS neighbour, a.rank::INTEGER AS neighbour_rank, b.key AS second, b.count AS second_count,
       b.rank::INTEGER AS second_rank
FROM top a JOIN reg u ON a.word = u.word AND u.degree = 1 LEFT JOIN top b ON b.word = a.key"""

TTL_COUNTS_SQL = """
WITH once AS (
  SELECT run_id, batch_id, target, word, key, max(delta) AS delta, max(batch_ts) AS batch_ts
  FROM count_writes WHERE key IS NOT NULL AND target IN ('word_edges', 'places') GROUP BY ALL
),
t AS (SELECT target, word, key, batch_ts, sum(delta) AS delta FROM once GROUP BY ALL),
g AS (
  SELECT *, CASE WHEN lag(batch_ts) OVER w IS NULL
                   OR epoch_us(batch_ts) - epoch_us(lag(batch_ts) OVER w) >= 1200000000 THEN 1 ELSE 0 END AS new_run
  FROM t WINDOW w AS (PARTITION BY target, word, key ORDER BY batch_ts)
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY target, word, key ORDER BY batch_ts) AS run FROM g),
l AS (SELECT *, max(run) OVER (PARTITION BY target, word, key) AS last_run FROM r),
a AS (SELECT max(batch_ts) AS as_of FROM count_writes)
SELECT target, word, key, sum(delta)::BIGINT AS count, max(batch_ts) AS last_write
FROM l, a WHERE run = last_run GROUP BY target, word, key, as_of
HAVING epoch_us(as_of) - epoch_us(max(batch_ts)) < 1200000000"""

# Registry of the streaming jobs: stored terms and requested terms, each timed
# by its earliest registration or request.
_STREAM_REGISTRY = f"""
reg AS (
  SELECT word, min(t) AS registered_at FROM (
    SELECT word, registered_at AS t FROM tracked_terms WHERE word IS NOT NULL
    UNION ALL
    SELECT unnest(regexp_extract_all(value, {WORD})) AS word, requested_at AS t FROM term_requests
  ) GROUP BY word
),
reg_tok AS (SELECT DISTINCT word, unnest(regexp_extract_all(lower(word), {TOKEN})) AS tok FROM reg)"""

_STREAM_RAW_MATCHES = """
raw_tok AS (SELECT DISTINCT rid, unnest(regexp_extract_all(lower(text), """ + TOKEN + """)) AS tok FROM rp),
counted AS (
  SELECT DISTINCT p.rid, t.word FROM raw_tok p JOIN reg_tok t USING (tok) JOIN rp USING (rid) JOIN reg r USING (word)
  WHERE rp.received_at >= r.registered_at
)"""

_STREAM_CLEAN_MATCHES = """
post_tok AS (SELECT DISTINCT msg_id, unnest(regexp_extract_all(lower(text), """ + TOKEN + """)) AS tok FROM cp),
counted AS (
  SELECT DISTINCT p.msg_id, t.word FROM post_tok p JOIN reg_tok t USING (tok) JOIN cp USING (msg_id) JOIN reg r USING (word)
  WHERE cp.received_at >= r.registered_at
)"""

RAW_STREAM_JOB_SQL = with_ctes(RAW_POSTS, _STREAM_REGISTRY, _STREAM_RAW_MATCHES) + f""",
tags AS (
  SELECT rid, unnest(CASE WHEN regexp_matches(lower(text), {BARE_HASH}) THEN []::VARCHAR[]
                          ELSE regexp_extract_all(lower(text), {HASHTAG}, 1) END) AS tag FROM rp
)
SELECT c.word, t.tag, count(*)::BIGINT AS count FROM counted c JOIN tags t USING (rid) GROUP BY ALL"""

STREAM_PLACE_COUNTS_SQL = with_ctes(RAW_POSTS, _STREAM_REGISTRY, _STREAM_RAW_MATCHES) + """
SELECT c.word, p.place, count(*)::BIGINT AS count FROM counted c JOIN rp p USING (rid) GROUP BY ALL"""

STREAM_WORD_COUNTS_SQL = with_ctes(CLEAN_POSTS, _STREAM_REGISTRY, _STREAM_CLEAN_MATCHES, STOP, CLEAN_NEIGHBOURS) + """
SELECT c.word, n.neighbour, count(*)::BIGINT AS count FROM counted c JOIN nbs n USING (msg_id) GROUP BY ALL"""

_EXPIRING = """,
g AS (
  SELECT *, CASE WHEN lag(w) OVER win IS NULL OR epoch_us(w) - epoch_us(lag(w) OVER win) >= 1200000000
                 THEN 1 ELSE 0 END AS new_run
  FROM writes WINDOW win AS (PARTITION BY word, k ORDER BY w)
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY word, k ORDER BY w) AS run FROM g),
l AS (SELECT *, max(run) OVER (PARTITION BY word, k) AS last_run FROM r),
clock AS (SELECT make_timestamp(max(epoch_us(received_at) // 5000000) * 5000000) AS as_of FROM cp)
SELECT word, k AS {key}, sum(n)::BIGINT AS count FROM l, clock WHERE run = last_run
GROUP BY word, k, as_of HAVING epoch_us(as_of) - epoch_us(max(w)) < 1200000000"""

CLEAN_STREAM_JOB_SQL = with_ctes(CLEAN_POSTS, _STREAM_REGISTRY, _STREAM_CLEAN_MATCHES, STOP, CLEAN_NEIGHBOURS) + """,
writes AS (
  SELECT c.word, n.neighbour AS k, make_timestamp((epoch_us(p.received_at) // 5000000) * 5000000) AS w, count(*) AS n
  FROM counted c JOIN nbs n USING (msg_id) JOIN cp p USING (msg_id) GROUP BY ALL
)""" + _EXPIRING.replace("{key}", "neighbour")

STREAM_EXPIRING_PLACE_COUNTS_SQL = with_ctes(CLEAN_POSTS, _STREAM_REGISTRY, _STREAM_CLEAN_MATCHES) + """,
writes AS (
  SELECT c.word, lower(p.place) AS k, make_timestamp((epoch_us(p.received_at) // 5000000) * 5000000) AS w, count(*) AS n
  FROM counted c JOIN cp p USING (msg_id) GROUP BY ALL
)""" + _EXPIRING.replace("{key}", "place")

PLACE_EPISODES_JOB_SQL = with_ctes(CLEAN_POSTS, _STREAM_REGISTRY, _STREAM_CLEAN_MATCHES) + """,
writes AS (
  SELECT c.word, lower(p.place) AS place, epoch_us(p.received_at) // 5000000 * 5 AS w FROM counted c JOIN cp p USING (msg_id)
),
g AS (SELECT *, coalesce(w - lag(w) OVER win >= 1200, true) AS starts FROM writes WINDOW win AS (PARTITION BY word, place ORDER BY w)),
r AS (SELECT *, sum(starts::INT) OVER (PARTITION BY word, place ORDER BY w) AS run FROM g),
clock AS (SELECT max(epoch_us(received_at) // 5000000 * 5) AS as_of FROM cp)
SELECT word, place, make_timestamp(min(w) * 1000000) AS started_at, make_timestamp(max(w) * 1000000) AS last_write, count(*)::BIGINT AS posts
FROM r, clock GROUP BY word, place, run, as_of HAVING as_of - max(w) >= 1200"""

KEYWORD_SUBSET_JOB_SQL = with_ctes(CLEAN_POSTS) + """
SELECT msg_id, value FROM cf0 WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
  AND (contains(j ->> '$.text', 'rain') OR contains(j ->> '$.text', 'Storm'))"""

TOPIC_ARCHIVE_JOB_SQL = """
SELECT topic, CAST(received_at AS DATE) AS archive_date, msg_id, received_at, value FROM post_feed"""

FORGET_TERMS_SQL = "SELECT word, degree, parent, registered_at FROM tracked_terms WHERE false"

RESET_COUNTS_SQL = "SELECT target, word, key, delta AS count FROM count_writes WHERE false"

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

PARSE_POSTS_SQL = f"""
WITH v AS (SELECT msg_id, topic, received_at, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
o AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM v)
SELECT msg_id, topic, received_at, is_object,
  is_object AND coalesce(json_exists(j, '$.created_at'), false) AS has_created_at,
  CASE WHEN json_type(j, '$.id_str') = 'VARCHAR' THEN j ->> '$.id_str' END AS id_str,
  CASE WHEN json_type(j, '$.user.id_str') = 'VARCHAR' THEN j ->> '$.user.id_str' END AS user_id_str,
  CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
  CASE WHEN regexp_full_match(j ->> '$.timestamp_ms', '[0-9]+')
       THEN make_timestamp(TRY_CAST(j ->> '$.timestamp_ms' AS BIGINT) * 1000) END AS ts,
  CASE WHEN json_type(j, '$.place.name') = 'VARCHAR' THEN j ->> '$.place.name' END AS place_name,
  CASE WHEN json_type(j, '$.place.country_code') = 'VARCHAR' THEN j ->> '$.place.country_code' END AS country_code,
  CASE WHEN json_type(j, '$.coordinates.coordinates[0]') IN {_NUMBER_TYPES}
       THEN (j ->> '$.coordinates.coordinates[0]')::DOUBLE END AS lon,
  CASE WHEN json_type(j, '$.coordinates.coordinates[1]') IN {_NUMBER_TYPES}
       THEN (j ->> '$.coordinates.coordinates[1]')::DOUBLE END AS lat
FROM o"""

CLEAN_ARCHIVE_JOB_SQL = f"""
WITH v AS (SELECT msg_id, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
c AS (SELECT msg_id, j, {_RAW_REASON} AS reason, regexp_replace(j ->> '$.text', '[^\\x00-\\x7F]', '', 'g') AS s FROM v)
SELECT msg_id, s AS text, regexp_extract_all(s, {HASHTAG}, 1) AS hashtags,
       regexp_replace(j ->> '$.place.name', '[^\\x00-\\x7F]', '', 'g') || ', ' ||
       regexp_replace(j ->> '$.place.country_code', '[^\\x00-\\x7F]', '', 'g') AS place,
       j ->> '$.timestamp_ms' AS time
FROM c WHERE reason = 'kept'"""

LIVE_CAPTURE_JOB_SQL = f"""
WITH v AS (SELECT msg_id, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
s AS (SELECT * FROM v WHERE json_type(j) = 'OBJECT' AND coalesce(json_exists(j, '$.created_at'), false)),
p AS (
  SELECT msg_id, value,
    CASE WHEN json_type(j, '$.coordinates.coordinates[0]') IN {_NUMBER_TYPES}
         THEN (j ->> '$.coordinates.coordinates[0]')::DOUBLE END AS lon,
    CASE WHEN json_type(j, '$.coordinates.coordinates[1]') IN {_NUMBER_TYPES}
         THEN (j ->> '$.coordinates.coordinates[1]')::DOUBLE END AS lat,
    CASE WHEN json_type(j, '$.place.bounding_box.coordinates[0]') = 'ARRAY'
         THEN TRY_CAST(j -> '$.place.bounding_box.coordinates[0]' AS DOUBLE[][]) END AS ring
  FROM s
)
SELECT msg_id, value FROM p
WHERE CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
      ELSE coalesce(len(ring) > 0
                    AND list_min(list_transform(ring, lambda x: x[1])) <= 180 AND list_max(list_transform(ring, lambda x: x[1])) >= -180
                    AND list_min(list_transform(ring, lambda x: x[2])) <= 90 AND list_max(list_transform(ring, lambda x: x[2])) >= -90,
                    false) END"""

COOCCURRENCE_LIFT_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES, STOP, CLEAN_NEIGHBOURS) + """,
c AS (SELECT m.word, n.neighbour, count(*) AS count FROM matches m JOIN nbs n USING (msg_id) GROUP BY ALL),
tp AS (SELECT word, count(*) AS term_posts FROM matches GROUP BY word),
df AS (SELECT neighbour, count(*) AS word_posts FROM nbs GROUP BY neighbour),
n AS (SELECT count(*) AS posts FROM cp)
SELECT c.word, c.neighbour, c.count::BIGINT AS count, c.count * n.posts / (tp.term_posts * df.word_posts) AS lift
FROM c JOIN tp USING (word) JOIN df USING (neighbour), n"""

TERM_REPORT_JOB_SQL = with_ctes(FOLDED) + """,
reg AS (
  SELECT word, arg_min(degree, (registered_at, query_id)) AS degree FROM tracked_terms WHERE word IS NOT NULL GROUP BY word
),
users AS (SELECT word FROM reg WHERE degree = 1),
top_e AS (SELECT word, key, count, rank FROM ranked WHERE target = 'word_edges' AND rank <= 10),
top_p AS (SELECT word, key, count, rank FROM ranked WHERE target = 'places' AND rank <= 10),
places AS (
  SELECT word, list({'name': key, 'y': count, 'drilldown': 'null'} ORDER BY rank) AS places FROM top_p GROUP BY word
),
conns AS (
  SELECT word, list({'name': key, 'y': count, 'drilldown': key} ORDER BY rank) AS connections FROM top_e GROUP BY word
),
points AS (SELECT word AS key, list({'name': key, 'y': count} ORDER BY rank) AS data FROM top_e GROUP BY word),
drills AS (
  SELECT e.word, list({'name': e.key, 'id': e.key, 'data': coalesce(p.data, [])} ORDER BY e.rank) AS drilldowns
  FROM top_e e LEFT JOIN points p ON p.key = e.key GROUP BY e.word
)
SELECT u.word, coalesce(places, []) AS places, coalesce(connections, []) AS connections,
       coalesce(drilldowns, []) AS drilldowns
FROM users u LEFT JOIN places USING (word) LEFT JOIN conns USING (word) LEFT JOIN drills USING (word)"""

TOPIC_CLUSTERS_SQL = with_ctes(FOLDED) + """,
edges AS (SELECT word AS a, key AS b FROM ranked WHERE target = 'word_edges' AND rank <= 10),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
nodes AS (SELECT a AS node FROM und UNION SELECT b FROM und),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, und.b FROM r JOIN und ON und.a = r.other
  )
  SELECT node, min(other) AS cluster FROM r GROUP BY node
)
SELECT node, cluster FROM reach"""

TERM_VELOCITY_SQL = with_ctes(CLEAN_POSTS, TERMS, CLEAN_MATCHES) + """,
timed AS (
  SELECT msg_id, CASE WHEN regexp_full_match(j ->> '$.time', '[0-9]+')
                      THEN make_timestamp(TRY_CAST(j ->> '$.time' AS BIGINT) * 1000) END AS ts FROM cp
),
h AS (
  SELECT m.word, date_trunc('hour', t.ts) AS hour, count(*)::BIGINT AS posts
  FROM matches m JOIN timed t USING (msg_id) WHERE t.ts IS NOT NULL GROUP BY ALL
)
SELECT a.word, a.hour, a.posts, coalesce(b.posts, 0)::BIGINT AS previous,
       CASE WHEN b.posts > 0 THEN a.posts / b.posts END AS ratio
FROM h a LEFT JOIN h b ON b.word = a.word AND b.hour + INTERVAL 1 DAY = a.hour"""

USER_TOP_TERMS_SQL = with_ctes(TERMS) + f""",
v AS (SELECT row_number() OVER () AS rid, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
up AS (
  SELECT rid, j ->> '$.text' AS text, j ->> '$.user.id_str' AS user_id FROM v
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' AND json_type(j, '$.user.id_str') = 'VARCHAR'
),
tok AS (SELECT DISTINCT rid, unnest(regexp_extract_all(lower(text), {TOKEN})) AS tok FROM up),
m AS (SELECT DISTINCT p.rid, t.word FROM tok p JOIN term_tok t USING (tok)),
c AS (SELECT up.user_id, m.word, count(*)::BIGINT AS posts FROM m JOIN up USING (rid) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY posts DESC, word ASC)::INTEGER AS rank FROM c)
SELECT user_id, word, posts, rank FROM r WHERE rank <= 5"""

# Totals that the raw post stream stores, by target.
_STORED_TOTALS = f"""
tags AS (
  SELECT rid, unnest(CASE WHEN regexp_matches(lower(text), {BARE_HASH}) THEN []::VARCHAR[]
                          ELSE regexp_extract_all(lower(text), {HASHTAG}, 1) END) AS tag FROM rp
),
stored AS (
  SELECT 'places' AS target, c.word, p.place AS key, p.received_at FROM counted c JOIN rp p USING (rid)
  UNION ALL
  SELECT 'hashtag_edges', c.word, t.tag, p.received_at FROM counted c JOIN rp p USING (rid) JOIN tags t USING (rid)
)"""

LIVE_DASHBOARD_JOB_SQL = with_ctes(RAW_POSTS, _STREAM_REGISTRY, _STREAM_RAW_MATCHES, _STORED_TOTALS) + """
SELECT word, CASE target WHEN 'places' THEN 'places' ELSE 'connections' END AS series,
       row_number() OVER (PARTITION BY target, word ORDER BY count(*) DESC, key DESC)::INTEGER AS rank, key AS name, count(*)::BIGINT AS y
FROM stored GROUP BY target, word, key QUALIFY rank <= 10"""

DEPLOYMENT_RESET_JOB_SQL = with_ctes(RAW_POSTS, _STREAM_REGISTRY, _STREAM_RAW_MATCHES, _STORED_TOTALS) + """
SELECT target, word, key, count(*)::BIGINT AS count FROM stored WHERE received_at >= TIMESTAMP '2026-03-05' GROUP BY ALL"""

BACKFILL_MERGE_TOTALS_SQL = with_ctes(CLEAN_POSTS, _STREAM_REGISTRY, STOP, CLEAN_NEIGHBOURS) + f""",
post_tok AS (SELECT DISTINCT msg_id, unnest(regexp_extract_all(lower(text), {TOKEN})) AS tok FROM cp),
counted AS (
  SELECT DISTINCT msg_id, word FROM post_tok JOIN reg_tok USING (tok) JOIN cp USING (msg_id) JOIN reg USING (word)
  WHERE received_at >= registered_at OR word NOT IN (SELECT word FROM tracked_terms WHERE word IS NOT NULL)
)
SELECT word, neighbour, count(*)::BIGINT AS count FROM counted JOIN nbs USING (msg_id) GROUP BY ALL"""


def _top_neighbours(name: str, terms: str) -> str:
    return f"""
{name}_tok AS (SELECT DISTINCT word, unnest(regexp_extract_all(lower(word), {TOKEN})) AS tok FROM {terms}),
{name} AS (
  SELECT word, neighbour, count(*)::BIGINT AS n, row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, neighbour DESC)::INTEGER AS rank
  FROM (SELECT DISTINCT msg_id, word FROM post_tok JOIN {name}_tok USING (tok)) JOIN nbs USING (msg_id)
  GROUP BY word, neighbour QUALIFY rank <= 10
)"""


WORD_NETWORK_JOB_SQL = with_ctes(CLEAN_POSTS, STOP, CLEAN_NEIGHBOURS) + f""",
post_tok AS (SELECT DISTINCT msg_id, unnest(regexp_extract_all(lower(text), {TOKEN})) AS tok FROM cp),
timed AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY registered_at, query_id) AS place FROM tracked_terms WHERE word IS NOT NULL),
users AS (SELECT word FROM timed WHERE place = 1 AND degree = 1),{_top_neighbours("near", "users")},
found AS (SELECT DISTINCT neighbour AS word FROM near),{_top_neighbours("far", "found")}
SELECT a.word, a.neighbour, a.n AS neighbour_count, a.rank AS neighbour_rank, b.neighbour AS second, b.n AS second_count, b.rank AS second_rank
FROM near a LEFT JOIN far b ON b.word = a.neighbour"""

DEDUPLICATED_ARCHIVE_JOB_SQL = """
WITH m AS (SELECT msg_id, received_at, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
o AS (SELECT *, CASE WHEN json_type(j, '$.id_str') = 'VARCHAR' THEN j ->> '$.id_str' END AS id FROM m WHERE json_type(j) = 'OBJECT'),
gone AS (SELECT j ->> '$.delete.status.id_str' AS id FROM o WHERE json_type(j, '$.delete.status.id_str') = 'VARCHAR')
SELECT msg_id, received_at, value, count(*) OVER copies AS copies
FROM o WHERE json_exists(j, '$.created_at') AND (id IS NULL OR id NOT IN (SELECT id FROM gone))
WINDOW copies AS (PARTITION BY id, CASE WHEN id IS NULL THEN msg_id END)
QUALIFY row_number() OVER (PARTITION BY id, CASE WHEN id IS NULL THEN msg_id END ORDER BY received_at, msg_id) = 1"""

TERM_COVERAGE_JOB_SQL = with_ctes(CLEAN_POSTS, _STREAM_REGISTRY) + f""",
texts AS (SELECT msg_id, text, regexp_extract_all(lower(text), {TOKEN}) AS found FROM cp),
asked AS (SELECT word, regexp_extract_all(lower(word), {TOKEN}) AS wanted FROM reg),
tested AS (SELECT word, contains(text, word) AS c, list_has_any(found, wanted) AS m FROM asked LEFT JOIN texts ON true)
SELECT word, count_if(c)::BIGINT AS contained, count_if(m)::BIGINT AS matched, count_if(c AND m)::BIGINT AS both FROM tested GROUP BY word"""

PLACE_RECOVERY_JOB_SQL = """
WITH m AS (SELECT msg_id, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM post_feed),
o AS (
  SELECT row_number() OVER () AS rid, msg_id, json_type(j, '$.text') = 'VARCHAR' AS has_text,
         CASE WHEN json_type(j, '$.place.name') = 'VARCHAR' THEN j ->> '$.place.name' END AS name,
         CASE WHEN json_type(j, '$.place.country_code') = 'VARCHAR' THEN j ->> '$.place.country_code' END AS cc,
         try_cast(j -> '$.coordinates.coordinates[0]' AS DOUBLE) AS lon, try_cast(j -> '$.coordinates.coordinates[1]' AS DOUBLE) AS lat,
         try_cast(j -> '$.place.bounding_box.coordinates[0]' AS DOUBLE[][]) AS ring
  FROM m WHERE json_type(j) = 'OBJECT'
),
b AS (
  SELECT DISTINCT regexp_replace(name || ', ' || cc, '[^\\x00-\\x7F]', '', 'g') AS place,
         list_transform(ring, lambda p: p[1]) AS xs, list_min(list_transform(ring, lambda p: p[2])) AS south, list_max(list_transform(ring, lambda p: p[2])) AS north
  FROM o WHERE name <> '' AND cc <> '' AND len(ring) > 0
),
boxes AS (
  SELECT place, south, north, list_max(xs) - list_min(xs) > 180 AS crosses,
         CASE WHEN crosses THEN list_min(list_filter(xs, lambda x: x > 0)) ELSE list_min(xs) END AS west,
         CASE WHEN crosses THEN list_max(list_filter(xs, lambda x: x < 0)) ELSE list_max(xs) END AS east
  FROM b
),
u AS (SELECT * FROM o WHERE has_text AND (name IS NULL OR cc IS NULL) AND lon IS NOT NULL AND lat IS NOT NULL),
hit AS (
  SELECT rid, boxes.place, (east - west + CASE WHEN crosses THEN 360 ELSE 0 END) * (north - south) AS area
  FROM u JOIN boxes ON lat BETWEEN south AND north AND CASE WHEN crosses THEN lon >= west OR lon <= east ELSE lon BETWEEN west AND east END
),
best AS (SELECT rid, place FROM hit QUALIFY row_number() OVER (PARTITION BY rid ORDER BY area, place) = 1)
SELECT msg_id, best.place FROM u LEFT JOIN best USING (rid)"""
