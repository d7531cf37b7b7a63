"""Reference SQL (DuckDB dialect) stating what many of the jobs return.

Each constant is one query over views named like the tables. The SQL is an
independent, plain statement of each job's rule (tokens by unnest and join
instead of array folds, for example), so comparing the two checks both.
Shared steps are common table expressions assembled below.
"""

from __future__ import annotations

# ASCII white space as text cleaning understands it.
_WS = r"[ \t\n\x0B\f\r]"


def _clean(expr: str) -> str:
    """normalize_text in DuckDB: delete non-letters, trim, lower, CR/LF."""
    deleted = f"regexp_replace({expr}, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')"
    trimmed = f"regexp_replace({deleted}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"replace(replace(replace(lower({trimmed}), chr(13) || chr(10), ' '), chr(13), ' '), chr(10), ' ')"


WORDS = f"""
raw_words AS (
  SELECT DISTINCT list_name, {_clean('word')} AS word FROM word_lines),
words AS (
  SELECT list_name, word FROM raw_words
  WHERE word <> '' AND NOT (list_name = 'stop' AND word IN (
    SELECT word FROM raw_words WHERE list_name IN ('negator', 'intensifier')))),
stop_re AS (
  SELECT coalesce('\\b(' || string_agg(word, '|') || ')\\b', '$^') AS re FROM words
  WHERE list_name = 'stop' AND regexp_full_match(word, '[a-z]+')),
lex AS (
  SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word,
         arg_min(polarity, word) AS p, arg_min(subjectivity, word) AS s
  FROM sentiment_words WHERE polarity IS NOT NULL GROUP BY 1
  HAVING lower(regexp_replace(min(word), '^\\s+|\\s+$', '', 'g')) <> '')"""


def _polarity(src: str, name: str) -> str:
    """CTE ``name``(k, polarity, subjectivity) from ``src``(k, txt)."""
    return f"""
{name}_tok AS (
  SELECT k, txt, regexp_extract_all(replace(lower(txt), '''', ''), '[a-z]+') AS t FROM {src}),
{name}_ex AS (
  SELECT k, t, i FROM {name}_tok, LATERAL (SELECT unnest(generate_series(1, len(t))) AS i)),
{name}_hit AS (
  SELECT e.k, l.s,
    l.p * CASE
      WHEN (i > 1 AND t[i - 1] IN (SELECT word FROM words WHERE list_name = 'negator'))
        OR (i > 2 AND t[i - 1] IN (SELECT word FROM words WHERE list_name = 'intensifier')
                  AND t[i - 2] IN (SELECT word FROM words WHERE list_name = 'negator')) THEN -5
      WHEN i > 1 AND t[i - 1] IN (SELECT word FROM words WHERE list_name = 'intensifier') THEN 13
      ELSE 10 END AS w
  FROM {name}_ex e JOIN lex l ON l.word = e.t[e.i]),
{name} AS (
  SELECT o.k,
    CASE WHEN o.txt IS NULL THEN NULL WHEN count(h.w) = 0 THEN 0.0
         ELSE greatest(-1.0, least(1.0, sum(h.w) / (1000.0 * count(h.w)))) END AS polarity,
    CASE WHEN o.txt IS NULL THEN NULL WHEN count(h.s) = 0 THEN 0.0
         ELSE sum(h.s) / (100.0 * count(h.s)) END AS subjectivity
  FROM {name}_tok o LEFT JOIN {name}_hit h ON h.k = o.k
  GROUP BY o.k, o.txt)"""


def _class(p: str) -> str:
    return (f"CASE WHEN {p} IS NULL THEN NULL WHEN {p} <= -0.6 THEN 0 WHEN {p} <= -0.2 THEN 1 "
            f"WHEN {p} < 0.2 THEN 2 WHEN {p} < 0.6 THEN 3 ELSE 4 END")


_STRIPPED = f"regexp_replace({_clean('text')}, (SELECT re FROM stop_re), '', 'g')"

STORE_SCORED = f"""{WORDS},
store_strip AS (SELECT id AS k, {_STRIPPED} AS txt FROM post_store),
{_polarity('store_strip', 'store_pol')},
store_scored AS (
  SELECT s.k AS id, s.txt AS text, {_class('p.polarity')} AS sentiment_class
  FROM store_strip s JOIN store_pol p ON p.k = s.k),
store_result AS (
  SELECT id, text, sentiment_class,
    CASE WHEN sentiment_class IS NULL THEN NULL WHEN sentiment_class <= 1 THEN 2.0 ELSE 1.0 END AS negative_score,
    CASE WHEN sentiment_class IS NULL THEN NULL WHEN sentiment_class >= 3 THEN 2.0 ELSE 1.0 END AS positive_score,
    CASE WHEN sentiment_class IS NULL THEN NULL WHEN sentiment_class <= 1 THEN -1
         WHEN sentiment_class >= 3 THEN 1 ELSE 0 END AS result
  FROM store_scored)"""


def _tags(src: str, key: str) -> str:
    """Rows (key, tag_pos, tag) of the non-empty ';' pieces of ``src``.tags."""
    return f"""(SELECT {key}, CAST(i - 1 AS INTEGER) AS tag_pos, l[i] AS tag
  FROM (SELECT {key}, list_filter(string_split(tags, ';'), lambda x: x <> '') AS l FROM {src}),
       LATERAL (SELECT unnest(generate_series(1, len(l))) AS i))"""


_WIRE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}(\d{2})?)$"

DECODED = f"""
msg AS (
  SELECT *, try(decode(value)) AS s FROM feed_messages),
msg2 AS (
  SELECT *, coalesce(try(json_valid(s)), false) AND coalesce(try(json_type(s)) = 'OBJECT', false) AS obj
  FROM msg),
msg3 AS (
  SELECT *,
    CASE WHEN obj AND try(json_type(s, '$.id')) = 'VARCHAR' THEN try(s ->> '$.id') END AS id_s,
    CASE WHEN obj AND try(json_type(s, '$.text')) = 'VARCHAR' THEN try(s ->> '$.text') END AS text_s,
    CASE WHEN obj AND try(json_type(s, '$.tags')) = 'VARCHAR' THEN try(s ->> '$.tags') END AS tags_s,
    CASE WHEN obj AND try(json_type(s, '$.created_at')) = 'VARCHAR' THEN try(s ->> '$.created_at') END AS created_s
  FROM msg2),
msg4 AS (
  SELECT *, CASE WHEN regexp_full_match(created_s, '{_WIRE}')
                 THEN try_cast(created_s AS TIMESTAMPTZ) END AS created_ts FROM msg3),
decoded_all AS (
  SELECT *, CASE WHEN NOT obj THEN 'bad_json'
                 WHEN id_s IS NULL OR id_s = '' THEN 'missing_id'
                 WHEN text_s IS NULL THEN 'missing_text'
                 WHEN created_ts IS NULL THEN 'bad_created_at' END AS reason
  FROM msg4),
decoded AS (
  SELECT id_s AS id, text_s AS text, tags_s AS tags, created_ts AS created_at, topic,
         "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS ingest_ts
  FROM decoded_all WHERE reason IS NULL)"""

FIRST_DELIVERY = f"""{DECODED},
first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_ts, topic, kafka_partition, kafka_offset) AS rn
    FROM decoded) WHERE rn = 1)"""

IDLE_HOUR = f"""{DECODED},
idle AS (
  SELECT * EXCLUDE (prev) FROM (
    SELECT *, lag(ingest_ts) OVER (PARTITION BY id ORDER BY ingest_ts, topic, kafka_partition, kafka_offset) AS prev
    FROM decoded)
  WHERE prev IS NULL OR ingest_ts - prev > INTERVAL 1 HOUR)"""

# ---------------------------------------------------------------- per query

NORMALIZE_POST_TEXT_SQL = f"SELECT id, {_clean('text')} AS clean_text FROM post_store"

STRIP_STOP_WORDS_SQL = f"WITH {WORDS} SELECT id, {_STRIPPED} AS stripped_text FROM post_store"

EXPLODE_TAGS_SQL = f"SELECT * FROM {_tags('post_store', 'id')}"

POST_WEEKDAY_SQL = ("SELECT id, CAST(dayofweek(timezone('UTC', created_at)) + 1 AS INTEGER) AS day_of_week "
                    "FROM post_store")

LOAD_WORD_LISTS_SQL = f"WITH {WORDS} SELECT list_name, word FROM words"

LOAD_LEXICON_SQL = (f"WITH {WORDS} SELECT word, p / 100.0 AS polarity, s / 100.0 AS subjectivity "
                    "FROM lex")

POST_POLARITY_SQL = f"""WITH {WORDS},
src AS (SELECT id AS k, text AS txt FROM post_store),
{_polarity('src', 'pol')}
SELECT k AS id, polarity FROM pol"""

POST_SUBJECTIVITY_SQL = f"""WITH {WORDS},
src AS (SELECT id AS k, text AS txt FROM post_store),
{_polarity('src', 'pol')}
SELECT k AS id, subjectivity FROM pol"""

STORE_SENTIMENT_SCORING_SQL = f"WITH {STORE_SCORED} SELECT * FROM store_result"

SENTIMENT_CLASS_SQL = f"WITH {STORE_SCORED} SELECT id, sentiment_class FROM store_result"

POSTS_OF_CLASS_SQL = (f"WITH {STORE_SCORED} SELECT * FROM store_result "
                      "WHERE negative_score > positive_score")

TAG_SENTIMENT_COUNTS_SQL = f"""WITH {STORE_SCORED}
SELECT t.tag, count(*) FILTER (WHERE r.result = -1) AS neg, count(*) FILTER (WHERE r.result = 1) AS pos,
       count(*) FILTER (WHERE r.result = 0) AS neu
FROM {_tags('post_store', 'id')} t JOIN store_result r ON r.id = t.id
WHERE r.result IS NOT NULL GROUP BY t.tag"""

_SPACE_TOKENS = """CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN rtrim(s, ' ') = '' THEN []
  ELSE string_split(rtrim(s, ' '), ' ') END"""

LEXICON_HIT_COUNTS_SQL = f"""WITH {WORDS},
st AS (SELECT id, {_STRIPPED} AS s FROM post_store),
tk AS (SELECT id, {_SPACE_TOKENS} AS t FROM st),
pl AS (SELECT coalesce(list(word) FILTER (WHERE list_name = 'positive'), []) AS pw,
              coalesce(list(word) FILTER (WHERE list_name = 'negative'), []) AS nw FROM words)
SELECT id, CAST(len(t) AS BIGINT) AS tokens,
  CAST(len(list_filter(t, lambda x: list_contains(pw, x))) AS BIGINT) AS positive_hits,
  CAST(len(list_filter(t, lambda x: list_contains(nw, x))) AS BIGINT) AS negative_hits
FROM tk, pl"""

NEGATIVE_RATIO_SQL = f"""WITH h AS ({LEXICON_HIT_COUNTS_SQL})
SELECT id, CASE WHEN tokens > 0 THEN negative_hits / tokens END AS negative_ratio FROM h"""

VALID_SCORE_POSTS_SQL = f"""WITH h AS ({LEXICON_HIT_COUNTS_SQL})
SELECT id, positive_hits, negative_hits FROM h
WHERE positive_hits <> negative_hits OR (positive_hits = negative_hits AND positive_hits > 0)"""

DECODE_MESSAGES_SQL = f"WITH {DECODED} SELECT * FROM decoded"

QUARANTINE_REJECTS_SQL = f"""WITH {DECODED}
SELECT topic, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS ingest_ts,
       value AS raw_value, reason FROM decoded_all WHERE reason IS NOT NULL"""

REJECT_REASON_SUMMARY_SQL = f"""WITH {DECODED}
SELECT topic, reason, count(*) AS messages FROM decoded_all WHERE reason IS NOT NULL GROUP BY ALL"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""WITH {DECODED}
SELECT topic, "partition" AS kafka_partition, count(*) AS messages,
  count(*) FILTER (WHERE reason IS NULL) AS valid_posts,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejects,
  count(DISTINCT id_s) FILTER (WHERE reason IS NULL) AS distinct_ids,
  count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT id_s) FILTER (WHERE reason IS NULL) AS repeated_deliveries
FROM decoded_all GROUP BY ALL"""

ARCHIVE_ROWS_SQL = f"""WITH {DECODED},
rng AS (SELECT topic, "partition" AS kafka_partition, min("offset") AS from_offset,
               max("offset") + 1 AS until_offset FROM feed_messages GROUP BY ALL)
SELECT d.id, d.text, d.tags, d.created_at, r.from_offset, r.until_offset, d.kafka_offset,
       d.topic, d.kafka_partition, CAST(dayofweek(timezone('UTC', d.created_at)) + 1 AS INTEGER) AS day_of_week
FROM decoded d JOIN rng r USING (topic, kafka_partition)"""

LATE_MESSAGE_REPORT_SQL = """
SELECT topic, kafka_partition, kafka_offset, ingest_ts,
       epoch_ms(m) - epoch_ms(ingest_ts) AS lag_ms FROM (
  SELECT topic, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS ingest_ts,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM feed_messages)
WHERE m IS NOT NULL AND epoch_ms(m) - epoch_ms(ingest_ts) > 3600000"""

DEDUP_POSTS_BY_ID_SQL = f"WITH {FIRST_DELIVERY} SELECT * FROM first_delivery"

DEDUP_IDLE_HOUR_SQL = f"WITH {IDLE_HOUR} SELECT * FROM idle"


def _feed_counts(posts_cte: str, posts_name: str) -> str:
    return f"""WITH {posts_cte},
{WORDS.lstrip()},
fs AS (SELECT id AS k, {_STRIPPED} AS txt FROM {posts_name}),
{_polarity('fs', 'fp')},
fr AS (SELECT p.k AS id, CASE WHEN {_class('p.polarity')} <= 1 THEN -1 WHEN {_class('p.polarity')} >= 3 THEN 1
                              ELSE 0 END AS result FROM fp p),
counts AS (
  SELECT t.tag, count(*) FILTER (WHERE r.result = -1) AS neg, count(*) FILTER (WHERE r.result = 1) AS pos,
         count(*) FILTER (WHERE r.result = 0) AS neu
  FROM {_tags(posts_name, 'id')} t JOIN fr r ON r.id = t.id GROUP BY t.tag)"""


BATCH_TAG_SENTIMENT_COUNTS_SQL = _feed_counts(FIRST_DELIVERY.lstrip(), "first_delivery") + \
    " SELECT * FROM counts"

COMPLETE_TAG_COUNTS_SQL = _feed_counts(FIRST_DELIVERY.lstrip(), "first_delivery") + \
    " SELECT * FROM counts WHERE neg > 0 AND pos > 0 AND neu > 0"

RESUME_OFFSETS_SQL = """SELECT topic, kafka_partition, max(until_offset) AS until_offset
FROM post_archive GROUP BY ALL"""

ARCHIVE_BATCH_AUDIT_SQL = """
WITH b AS (
  SELECT topic, kafka_partition, from_offset, until_offset, count(*) AS rows,
         count(*) FILTER (WHERE kafka_offset IS NULL) AS null_offsets
  FROM post_archive GROUP BY ALL),
d AS (
  SELECT topic, kafka_partition, from_offset, until_offset, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM post_archive) GROUP BY ALL)
SELECT b.topic, b.kafka_partition, b.from_offset, b.until_offset, b.rows, d.distinct_rows,
       b.rows - d.distinct_rows AS repeated_rows, b.null_offsets,
       b.from_offset - (SELECT max(x.until_offset) FROM b x WHERE x.topic = b.topic
                        AND x.kafka_partition = b.kafka_partition AND x.from_offset < b.from_offset) AS gap_before
FROM b JOIN d USING (topic, kafka_partition, from_offset, until_offset)"""

_ONE_PER_ID = "(SELECT DISTINCT * FROM reply_search)"
_HOT = ("(SELECT to_account FROM reply_search WHERE to_account IS NOT NULL GROUP BY 1 "
        "ORDER BY count(*) DESC, to_account LIMIT 1)")

POSTS_TO_ACCOUNT_SQL = f"SELECT * FROM {_ONE_PER_ID} WHERE lower(to_account) = lower({_HOT})"

NEWEST_POSTS_TO_ACCOUNT_SQL = (f"SELECT * FROM {_ONE_PER_ID} WHERE lower(to_account) = lower({_HOT}) "
                               "ORDER BY created_at DESC, CAST(id AS HUGEINT) DESC LIMIT 100")

_TARGETS = "(SELECT DISTINCT trim(target_id, ' \t\n\r') AS target_id FROM reply_targets)"

REPLIES_TO_TARGETS_SQL = (f"SELECT * FROM {_ONE_PER_ID} WHERE in_reply_to_id IN "
                          f"(SELECT target_id FROM {_TARGETS})")

ACCOUNT_REPLY_VOLUME_SQL = f"""SELECT lower(to_account) AS account, count(*) AS posts,
  count(DISTINCT screen_name) AS authors, count(in_reply_to_id) AS replies
FROM {_ONE_PER_ID} WHERE to_account IS NOT NULL GROUP BY 1"""

_EXPORT_ROWS = """(SELECT * FROM post_export WHERE NOT (
  post_id IS NOT DISTINCT FROM 'post_id' AND user_name IS NOT DISTINCT FROM 'user_name'
  AND posted IS NOT DISTINCT FROM 'posted' AND text IS NOT DISTINCT FROM 'text'
  AND likes IS NOT DISTINCT FROM 'likes' AND reposts IS NOT DISTINCT FROM 'reposts'))"""

EXPORT_CSV_SCAN_SQL = f"SELECT * FROM {_EXPORT_ROWS}"

_EXPORT_SCORED = f"""WITH {WORDS},
ex AS (SELECT row_number() OVER () AS k, * FROM {_EXPORT_ROWS}),
src AS (SELECT k, text AS txt FROM ex),
{_polarity('src', 'pol')},
an AS (SELECT ex.* EXCLUDE (k), pol.polarity,
         CASE WHEN pol.polarity < 0 THEN 'Negative' WHEN pol.polarity = 0 THEN 'Neutral'
              WHEN pol.polarity > 0 THEN 'Positive' END AS analysis
       FROM ex JOIN pol ON pol.k = ex.k)"""

ANALYZE_EXPORT_TABLE_SQL = _EXPORT_SCORED + " SELECT * FROM an"

DROP_NEUTRAL_ROWS_SQL = _EXPORT_SCORED + " SELECT * FROM an WHERE polarity IS NULL OR polarity <> 0"

OFFLINE_SENTIMENT_REPORT_SQL = _EXPORT_SCORED + \
    " SELECT analysis, count(*) AS n FROM an WHERE analysis IS NOT NULL GROUP BY 1 ORDER BY 1"

POST_STORE_PAGE_SQL = """SELECT *, CAST(ceil((SELECT count(*) FROM post_store) / 100.0) AS BIGINT) AS page_count
FROM post_store ORDER BY CAST(id AS HUGEINT), id LIMIT 100 OFFSET 100"""

POST_STORE_PREVIEW_SQL = "SELECT * FROM post_store ORDER BY CAST(id AS HUGEINT), id LIMIT 5"


ACCOUNT_REPLY_SENTIMENT_SQL = f"""WITH {WORDS},
src AS (SELECT id AS k, text AS txt FROM {_ONE_PER_ID}),
{_polarity('src', 'pol')}
SELECT lower(r.to_account) AS account, count(*) AS replies, count(*) FILTER (WHERE polarity < 0) AS negative,
  count(*) FILTER (WHERE polarity = 0) AS neutral, count(*) FILTER (WHERE polarity > 0) AS positive
FROM {_ONE_PER_ID} r JOIN pol ON pol.k = r.id
WHERE to_account IS NOT NULL AND in_reply_to_id IS NOT NULL GROUP BY 1"""


def _number(c: str) -> str:
    """A count written as digits or as thousands."""
    return (f"try_cast(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN {c} "
            f"WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]{{1,3}})?K') "
            f"THEN split_part(rtrim({c}, 'K'), '.', 1) || rpad(split_part(rtrim({c}, 'K'), '.', 2), 3, '0') END AS BIGINT)")


ENGAGEMENT_BY_SENTIMENT_SQL = _EXPORT_SCORED + f""",
one AS (SELECT DISTINCT post_id, analysis, {_number('likes')} AS likes, {_number('reposts')} AS reposts
        FROM an WHERE analysis IS NOT NULL)
SELECT analysis, count(*) AS posts, avg(likes) AS mean_likes, median(likes) AS median_likes,
  avg(reposts) AS mean_reposts, median(reposts) AS median_reposts FROM one GROUP BY 1"""

LEXICON_SCORER_CONFUSION_SQL = f"""WITH {WORDS},
src AS (SELECT sample_id AS k, {_STRIPPED} AS txt FROM training_posts WHERE text IS NOT NULL),
{_polarity('src', 'pol')}
SELECT label, {_class('polarity')} AS sentiment_class, count(*) AS posts,
  count(*) FILTER (WHERE sample_id % 5 = 0) AS held_out_posts
FROM training_posts JOIN pol ON pol.k = sample_id GROUP BY 1, 2"""

LEARN_SENTIMENT_WORDS_SQL = f"""WITH {WORDS},
posts AS (SELECT sample_id, label, text FROM training_posts WHERE text IS NOT NULL AND sample_id % 5 <> 0),
every AS (SELECT avg(label) AS m, var_pop(label) AS v FROM posts),
held AS (
  SELECT DISTINCT sample_id, label, unnest(regexp_extract_all(replace(lower(text), '''', ''), '[a-z]+')) AS word FROM posts),
per_word AS (SELECT word, count(*) AS posts, avg(label) AS w FROM held GROUP BY 1)
SELECT p.word, posts, greatest(-1.0, least(1.0, (w - m) / 2)) AS polarity, lex.p / 100.0 AS known_polarity
FROM per_word p CROSS JOIN every LEFT JOIN lex ON lex.word = p.word WHERE posts * (w - m) ** 2 > 9 * v + 1e-9"""

_POST_TAGS = f"(SELECT DISTINCT id, tag FROM {_tags('first_delivery', 'id')})"

TAG_COOCCURRENCE_COUNTS_SQL = f"""WITH {FIRST_DELIVERY}, t AS {_POST_TAGS}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2"""

DAILY_TRENDING_TAGS_SQL = f"""WITH {FIRST_DELIVERY},
archived AS (
  SELECT id, tags, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset NULLS LAST, from_offset, text NULLS FIRST,
                                 tags NULLS FIRST, created_at) AS rn FROM post_archive) WHERE rn = 1),
posts AS (
  SELECT * FROM archived UNION ALL
  SELECT id, tags, created_at FROM first_delivery WHERE id NOT IN (SELECT id FROM archived)),
counts AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, tag, count(DISTINCT p.id) AS posts
  FROM {_tags('posts', 'id')} t JOIN posts p ON p.id = t.id GROUP BY 1, 2),
both_weeks AS (
  SELECT a.day, a.tag, a.posts, CAST(coalesce(sum(b.posts), 0) AS BIGINT) AS previous_posts
  FROM counts a LEFT JOIN counts b ON b.tag = a.tag AND b.day < a.day AND b.day >= a.day - 7 GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, posts, previous_posts, posts - previous_posts / 7 AS growth FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * posts - previous_posts DESC, posts DESC, tag) AS rank
  FROM both_weeks) WHERE rank <= 10"""

ALL_POSTS_SCORED_SQL = f"""WITH {FIRST_DELIVERY},
rows AS (
  SELECT 1 AS place, 'archive' AS source, id, text, tags, created_at, NULL AS author FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset NULLS LAST, from_offset NULLS LAST,
             text NULLS LAST, tags NULLS LAST, created_at NULLS LAST) AS rn FROM post_archive) WHERE rn = 1
  UNION ALL SELECT 2, 'log', id, text, tags, created_at, NULL FROM first_delivery
  UNION ALL SELECT 3, 'store', id, text, tags, created_at, NULL FROM post_store
  UNION ALL SELECT 4, 'search', id, text, NULL, created_at, screen_name FROM {_ONE_PER_ID}
  UNION ALL SELECT 5, 'export', post_id, text, NULL,
    timezone('UTC', coalesce(try_strptime(posted, '%Y-%m-%d %H:%M:%S'), try_strptime(posted, '%Y-%m-%dT%H:%M:%S.%gZ'))),
    user_name FROM (SELECT DISTINCT * FROM {_EXPORT_ROWS})),
posts AS (
  SELECT id, arg_min(text, place) FILTER (WHERE text IS NOT NULL) AS text,
    arg_min(tags, place) FILTER (WHERE tags IS NOT NULL) AS tags,
    arg_min(created_at, place) FILTER (WHERE created_at IS NOT NULL) AS created_at,
    arg_min(author, place) FILTER (WHERE author IS NOT NULL) AS author,
    string_agg(source, ',' ORDER BY place) AS sources FROM rows GROUP BY 1),
{WORDS.lstrip()},
src AS (SELECT id AS k, {_STRIPPED} AS txt FROM posts),
{_polarity('src', 'pol')}
SELECT posts.*, CAST(sign({_class('polarity')} - 2) AS INTEGER) AS result FROM posts JOIN pol ON pol.k = id"""

NEGATIVE_SURGE_ALERTS_SQL = f"""WITH {IDLE_HOUR},
kept AS (SELECT *, topic || '/' || kafka_partition || '/' || kafka_offset AS pos FROM idle),
{WORDS.lstrip()},
src AS (SELECT pos AS k, {_STRIPPED} AS txt FROM kept),
{_polarity('src', 'pol')},
hours AS (
  SELECT t.tag, to_timestamp(CAST(floor(epoch(ingest_ts) / 3600) * 3600 AS BIGINT)) AS hour_start,
    count(*) FILTER (WHERE {_class('polarity')} <= 1) AS neg
  FROM {_tags('kept', 'pos')} t JOIN kept USING (pos) JOIN pol ON pol.k = pos GROUP BY 1, 2),
both_spans AS (
  SELECT a.tag, a.hour_start, a.neg, CAST(coalesce(sum(b.neg), 0) AS BIGINT) AS previous_neg
  FROM hours a LEFT JOIN hours b
    ON b.tag = a.tag AND b.hour_start < a.hour_start AND b.hour_start >= a.hour_start - INTERVAL 24 HOUR GROUP BY ALL)
SELECT *, previous_neg / 24 AS expected FROM both_spans
WHERE neg > previous_neg / 24 + 3 * sqrt(greatest(previous_neg / 24, 1))
  AND hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOUR"""

TAG_COMPLAINT_WORDS_SQL = _feed_counts(FIRST_DELIVERY.lstrip(), "first_delivery") + f""",
said AS (
  SELECT DISTINCT k AS id, unnest(regexp_extract_all(txt, '[a-z]+')) AS word
  FROM fs JOIN fr ON fr.id = fs.k WHERE fr.result = -1),
per_word AS (
  SELECT tag, word, count(*) AS posts FROM {_POST_TAGS} t JOIN said USING (id)
  WHERE word NOT IN (SELECT word FROM lex)
    AND word NOT IN (SELECT word FROM words WHERE list_name IN ('negator', 'intensifier')) GROUP BY 1, 2)
SELECT tag, CAST(rank AS INTEGER) AS rank, word, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY posts DESC, word) AS rank FROM per_word) WHERE rank <= 10"""

HOURLY_TAG_SENTIMENT_TREND_SQL = f"""WITH {IDLE_HOUR},
kept AS (SELECT *, topic || '/' || kafka_partition || '/' || kafka_offset AS pos FROM idle),
{WORDS.lstrip()},
src AS (SELECT pos AS k, {_STRIPPED} AS txt FROM kept),
{_polarity('src', 'pol')}
SELECT t.tag, to_timestamp(CAST(floor(epoch(created_at) / 3600) * 3600 AS BIGINT)) AS hour_start,
  count(*) FILTER (WHERE {_class('polarity')} <= 1) AS neg, count(*) FILTER (WHERE {_class('polarity')} >= 3) AS pos,
  count(*) FILTER (WHERE {_class('polarity')} = 2) AS neu
FROM {_tags('kept', 'pos')} t JOIN kept USING (pos) JOIN pol ON pol.k = pos GROUP BY 1, 2"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every constant above."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
