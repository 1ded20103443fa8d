"""Reference SQL (DuckDB dialect) for the text queries."""

# Token occurrences: split at runs of space, tab, LF, VT, FF and CR; drop
# empty pieces; keep everything else.
TOKENS_CTE = r"""
lines_t AS (SELECT line_id, received_at, client_id, value,
                   list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
            FROM text_lines),
tokens AS (SELECT line_id, received_at, client_id, unnest(range(1, len(toks) + 1)) AS position,
                  unnest(toks) AS token FROM lines_t)"""

TOKEN_STREAM_JOB = f"""WITH {TOKENS_CTE}
SELECT line_id, CAST(position AS INTEGER) AS position, token FROM tokens"""

WORD_PAIR_STREAM_JOB = f"""WITH {TOKENS_CTE}
SELECT line_id, CAST(position AS INTEGER) AS position, token AS key, 1 AS count FROM tokens"""

WORD_TIMER_JOB = f"""WITH {TOKENS_CTE}
SELECT line_id, CAST(position AS INTEGER) AS position, 'token' AS kind, token AS word, received_at AS at, 1 AS count
FROM tokens
UNION ALL
SELECT line_id, CAST(position AS INTEGER), 'timer', 'timer fired', received_at + INTERVAL 5 SECOND, 1 FROM tokens"""

WORD_COUNT_WINDOW_JOB = f"""WITH {TOKENS_CTE}
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS window_end,
       token AS word, count(*) AS count
FROM tokens GROUP BY ALL"""

WINDOW_WORD_COUNT_LABELED = f"""WITH {TOKENS_CTE},
c AS (SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, token AS word, count(*) AS count
      FROM tokens GROUP BY ALL)
SELECT word, window_start, window_start + INTERVAL 10 SECOND AS window_end, count,
       word || '|' || count || '|' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '|'
            || strftime(window_start + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S') AS label
FROM c"""

WINDOW_COUNT_DOUBLED = f"""WITH {TOKENS_CTE}
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, token AS word, count(*) AS count,
       2 * count(*) AS doubled
FROM tokens GROUP BY ALL"""

# Pieces with no empty check: a leading empty piece is kept, trailing empty
# pieces are dropped, an empty value is one empty piece, a blank value none.
# Upper case maps sharp s to 'SS' as full Unicode case mapping does.
UPPER_PROCESSED_TOKENS = r"""
WITH s AS (SELECT line_id, value, regexp_split_to_array(value, '[ \t\n\x0B\f\r]+') AS parts FROM text_lines),
p AS (SELECT line_id,
             CASE WHEN value = '' THEN ['']
                  WHEN NOT regexp_matches(value, '[^ \t\n\x0B\f\r]') THEN []::VARCHAR[]
                  WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1]
                  ELSE parts END AS pieces
      FROM s)
SELECT line_id, CAST(unnest(range(1, len(pieces) + 1)) AS INTEGER) AS position,
       'Processed: ' || replace(upper(unnest(pieces)), 'ẞ', 'SS') AS processed
FROM p"""

RUNNING_LINE_COUNT = """
SELECT line_id, row_number() OVER (ORDER BY line_id) AS running_count FROM text_lines"""

WORD_TOTALS_TWO_LEVEL = f"""WITH {TOKENS_CTE}
SELECT 'word' AS level, token AS word, count(*) AS count FROM tokens GROUP BY token
UNION ALL
SELECT 'total', NULL, count(*) FROM tokens"""

TOP_WORDS_PER_WINDOW = f"""WITH {TOKENS_CTE},
c AS (SELECT date_trunc('hour', received_at) AS hour_start, token AS word, count(*) AS count FROM tokens GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, word) AS rank FROM c)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10"""

# Exact distinct counts; the query itself returns an estimate within 5 %.
APPROX_DISTINCT_WORDS = f"""WITH {TOKENS_CTE}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS tokens, count(DISTINCT token) AS distinct_words
FROM tokens GROUP BY ALL"""

CLIENT_ACTIVITY_DAILY = f"""WITH {TOKENS_CTE},
l AS (SELECT client_id, CAST(received_at AS DATE) AS day, count(*) AS lines,
             count(CASE WHEN len(toks) = 0 THEN 1 END) AS blank_lines, sum(len(toks)) AS tokens
      FROM lines_t GROUP BY ALL),
d AS (SELECT client_id, CAST(received_at AS DATE) AS day, count(DISTINCT token) AS distinct_tokens
      FROM tokens GROUP BY ALL)
SELECT l.client_id, l.day, l.lines, l.blank_lines, l.tokens, coalesce(d.distinct_tokens, 0) AS distinct_tokens
FROM l LEFT JOIN d ON d.client_id = l.client_id AND d.day = l.day"""

TEXT_LINES = """
SELECT line_id, received_at, client_id, value FROM text_lines"""
