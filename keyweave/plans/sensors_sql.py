"""Reference SQL (DuckDB dialect) for the sensor queries, over whole-partition
windows, used to check the chunked Spark plans."""

# Every line with its parse: the second comma field must be an optional sign
# and digits within 32 bits; the first field is the id exactly as written.
PARSED_CTE = r"""
f AS (SELECT *, string_split(line, ',') AS parts FROM sensor_lines),
parsed AS (
  SELECT line_no, landed_at, read_at, gateway, line,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
              THEN TRY_CAST(parts[2] AS INTEGER) END AS temp,
         parts[1] AS first_field
  FROM f
),
lines_p AS (
  SELECT line_no, landed_at, read_at, gateway, line, temp IS NOT NULL AS valid,
         CASE WHEN temp IS NOT NULL THEN first_field END AS sensor_id, temp AS temperature
  FROM parsed
),
readings AS (SELECT line_no, sensor_id, temperature, read_at, gateway FROM lines_p WHERE valid)"""

SENSOR_INGEST_JOB = f"""WITH {PARSED_CTE}
SELECT line_no, sensor_id, temperature, read_at, gateway, valid FROM lines_p"""

SPLIT_READING_ROUTES = f"""WITH {PARSED_CTE}
SELECT line_no, CASE WHEN NOT valid THEN 'reject' WHEN temperature > 50 THEN 'breach' ELSE 'normal' END AS route,
       sensor_id, temperature FROM lines_p"""


def _streak(order: str) -> str:
    return f"""
r AS (SELECT *, temperature > 50 AS breach,
             row_number() OVER (PARTITION BY sensor_id ORDER BY {order}) AS rn FROM readings),
l AS (SELECT *, max(CASE WHEN NOT breach THEN rn END) OVER (PARTITION BY sensor_id ORDER BY {order}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_nb FROM r),
alerts AS (SELECT sensor_id, line_no, read_at, 5 AS streak FROM l
           WHERE breach AND (rn - coalesce(last_nb, 0)) % 5 = 0)"""


SENSOR_ALERT_JOB = f"""WITH {PARSED_CTE}, {_streak('line_no')}
SELECT sensor_id, line_no, read_at, streak,
       'sensor ' || sensor_id || ' read above 50 degrees 5 times in a row' AS message FROM alerts"""

STREAK_ALERTS = f"""WITH {PARSED_CTE}, {_streak('line_no')}
SELECT sensor_id, line_no, read_at, streak FROM alerts"""

STREAK_ALERTS_EVENT_ORDER = f"""WITH {PARSED_CTE}, {_streak('read_at, line_no')}
SELECT sensor_id, line_no, read_at, streak FROM alerts"""

ALERT_DAILY_SUMMARY = f"""WITH {PARSED_CTE}, {_streak('line_no')}
SELECT sensor_id, CAST(read_at AS DATE) AS day, count(*) AS alerts, min(read_at) AS first_alert_at,
       max(read_at) AS last_alert_at FROM alerts GROUP BY ALL"""

WINDOW_SENSOR_STATS = f"""WITH {PARSED_CTE}
SELECT sensor_id, time_bucket(INTERVAL 60 SECOND, read_at) AS window_start, count(*) AS n,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM readings GROUP BY ALL"""

SENSOR_DATA_QUALITY = f"""WITH {PARSED_CTE},
d AS (SELECT *, row_number() OVER (PARTITION BY gateway, line, read_at ORDER BY line_no) AS copy_no,
             (epoch_us(landed_at) - epoch_us(read_at)) / 1e6 AS delay FROM lines_p)
SELECT gateway, count(*) AS lines, count(CASE WHEN NOT valid THEN 1 END) AS rejects,
       count(CASE WHEN copy_no > 1 THEN 1 END) AS resends, count(CASE WHEN delay > 60 THEN 1 END) AS late,
       max(delay) AS max_delay_s
FROM d GROUP BY gateway"""

SENSOR_ALERT_THROTTLE = f"""WITH {PARSED_CTE}
SELECT sensor_id, time_bucket(INTERVAL 30 SECOND, read_at) AS window_start,
       arg_min(line_no, (read_at, line_no)) AS line_no, min(read_at) AS read_at,
       arg_min(temperature, (read_at, line_no)) AS temperature
FROM readings WHERE temperature > 50 GROUP BY ALL"""

SENSOR_BREACH_BURST = f"""WITH {PARSED_CTE},
b AS (SELECT * FROM readings WHERE temperature > 50),
c AS (SELECT line_no, sensor_id, read_at, count(*) OVER (PARTITION BY sensor_id ORDER BY read_at
          RANGE BETWEEN INTERVAL 29999999 MICROSECOND PRECEDING AND CURRENT ROW) AS breaches FROM b)
SELECT * FROM c WHERE breaches >= 5"""

RUNNING_SENSOR_AVG = f"""WITH {PARSED_CTE}
SELECT line_no, sensor_id, temperature,
       count(*) OVER w AS n, sum(temperature) OVER w AS total, avg(temperature) OVER w AS mean
FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LAST_N_READINGS = f"""WITH {PARSED_CTE}
SELECT line_no, sensor_id, list(temperature) OVER (PARTITION BY sensor_id ORDER BY line_no
       ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent FROM readings"""

SENSOR_TOTALS_EXPIRING = f"""WITH {PARSED_CTE},
g AS (SELECT *, CASE WHEN lag(read_at) OVER w IS NULL OR read_at > lag(read_at) OVER w + INTERVAL 10 SECOND
                THEN 1 ELSE 0 END AS s
      FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY read_at, line_no)),
i AS (SELECT *, sum(s) OVER (PARTITION BY sensor_id ORDER BY read_at, line_no) AS seg FROM g)
SELECT line_no, sensor_id, min(read_at) OVER (PARTITION BY sensor_id, seg) AS segment_start,
       count(*) OVER w2 AS n, sum(temperature) OVER w2 AS total
FROM i WINDOW w2 AS (PARTITION BY sensor_id, seg ORDER BY read_at, line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

OVERHEAT_EPISODES = f"""WITH {PARSED_CTE},
r AS (SELECT *, temperature > 50 AS breach,
             row_number() OVER (PARTITION BY sensor_id ORDER BY line_no)
             - row_number() OVER (PARTITION BY sensor_id, temperature > 50 ORDER BY line_no) AS grp
      FROM readings)
SELECT sensor_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS readings,
       max(temperature) AS max_temp, arg_min(read_at, line_no) AS started_at, arg_max(read_at, line_no) AS ended_at
FROM r WHERE breach GROUP BY sensor_id, grp"""

GATEWAY_SILENCE = """
WITH l AS (SELECT gateway, landed_at, lag(landed_at) OVER (PARTITION BY gateway ORDER BY landed_at, line_no) AS prev
           FROM sensor_lines)
SELECT gateway, prev AS silent_from, landed_at AS silent_to, (epoch_us(landed_at) - epoch_us(prev)) / 1e6 AS silence_s
FROM l WHERE prev IS NOT NULL AND landed_at > prev + INTERVAL 600 SECOND"""

READING_DELTAS = f"""WITH {PARSED_CTE}
SELECT line_no, sensor_id, temperature,
       lag(temperature) OVER (PARTITION BY sensor_id ORDER BY line_no) AS prev_temperature,
       temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY line_no) AS delta
FROM readings"""

SENSOR_ALERT_DELAY = f"""
SELECT a.line_no, a.sensor_id, l.gateway, l.read_at, l.landed_at,
       (epoch_us(l.landed_at) - epoch_us(l.read_at)) / 1e6 AS delay_s
FROM ({STREAK_ALERTS}) a JOIN sensor_lines l USING (line_no)
"""

HOTTEST_READINGS = f"""WITH {PARSED_CTE}
SELECT gateway, make_timestamptz(epoch_us(read_at) // 10000000 * 10000000) AS window_start,
       line_no, sensor_id, read_at, temperature
FROM lines_p WHERE valid
QUALIFY row_number() OVER (PARTITION BY gateway, epoch_us(read_at) // 10000000
                           ORDER BY temperature DESC, line_no) = 1
"""

OVERHEAT_INCIDENTS = f"""WITH {PARSED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY line_no)
             - row_number() OVER (PARTITION BY sensor_id, temperature > 50 ORDER BY line_no) AS grp FROM readings),
e AS (SELECT sensor_id, arg_min(gateway, line_no) AS gateway, min(line_no) AS line_no, min(read_at) AS a,
             max(read_at) AS b, max(temperature) AS max_temp
      FROM r WHERE temperature > 50 GROUP BY sensor_id, grp HAVING count(*) >= 5),
p AS (SELECT *, max(b) OVER (PARTITION BY gateway ORDER BY a, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS reached FROM e),
i AS (SELECT *, sum(CASE WHEN a <= reached THEN 0 ELSE 1 END) OVER (PARTITION BY gateway ORDER BY a, line_no) AS n FROM p)
SELECT gateway, min(a) AS started_at, max(b) AS ended_at, count(DISTINCT sensor_id) AS sensors, count(*) AS episodes,
       max(max_temp) AS max_temp
FROM i GROUP BY gateway, n
"""
