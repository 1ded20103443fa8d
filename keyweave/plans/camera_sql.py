"""Reference SQL (DuckDB dialect) for the camera queries.

Each constant states what one query returns, written directly over the raw
tables with whole-partition window functions, so it checks the chunked Spark
plans against a plain formulation. The tables are expected as views named
after them.
"""

# Valid, de-duplicated frames: a JSON object with a string camera_id, integer
# ts and integer cross_count in [0, 2^31-1]; the smallest msg_id per
# (camera_id, ts) wins. Copies of a msg_id are identical rows.
FRAMES_CTE = """
msgs AS (SELECT DISTINCT msg_id, msg_key, received_at, payload FROM camera_messages),
parsed AS (
  SELECT msg_id, msg_key, received_at, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM msgs WHERE payload IS NOT NULL
),
fields AS (
  SELECT msg_id, msg_key, received_at, doc,
         CASE WHEN doc IS NOT NULL THEN json_type(doc) END AS jt,
         CASE WHEN doc IS NOT NULL THEN json_type(doc, '$.camera_id') END AS cid_t,
         CASE WHEN doc IS NOT NULL THEN json_type(doc, '$.ts') END AS ts_t,
         CASE WHEN doc IS NOT NULL THEN json_type(doc, '$.cross_count') END AS cc_t
  FROM parsed
),
typed AS (
  SELECT msg_id, msg_key, received_at,
         doc ->> '$.camera_id' AS camera_id,
         TRY_CAST(doc ->> '$.ts' AS BIGINT) AS ts_ms,
         TRY_CAST(doc ->> '$.cross_count' AS BIGINT) AS cc
  FROM fields
  WHERE jt = 'OBJECT' AND cid_t = 'VARCHAR' AND ts_t IN ('BIGINT', 'UBIGINT')
    AND cc_t IN ('BIGINT', 'UBIGINT')
),
valid AS (
  SELECT msg_id, msg_key, received_at, camera_id, make_timestamp(ts_ms * 1000) AS ts,
         CAST(cc AS INTEGER) AS pass_count
  FROM typed WHERE ts_ms IS NOT NULL AND cc BETWEEN 0 AND 2147483647
),
frames AS (
  SELECT camera_id, ts, arg_min(pass_count, msg_id) AS pass_count, min(msg_id) AS msg_id,
         arg_min(received_at, msg_id) AS received_at
  FROM valid GROUP BY camera_id, ts
)"""

CAMERA_FRAMES = f"""WITH {FRAMES_CTE}
SELECT camera_id, ts, pass_count, msg_id, received_at FROM frames"""

CAMERA_REJECTS = f"""WITH {FRAMES_CTE}
SELECT msg_id, msg_key, received_at, payload, 'invalid' AS reason
FROM msgs WHERE msg_id NOT IN (SELECT msg_id FROM valid)"""

CAMERA_DATA_QUALITY = f"""WITH {FRAMES_CTE},
raw AS (SELECT msg_key, count(*) AS rows, count(DISTINCT msg_id) AS messages
        FROM camera_messages GROUP BY msg_key),
inv AS (SELECT msg_key, count(*) AS invalid FROM msgs
        WHERE msg_id NOT IN (SELECT msg_id FROM valid) GROUP BY msg_key),
dup AS (SELECT v.msg_key, count(*) AS duplicates FROM valid v
        WHERE v.msg_id NOT IN (SELECT msg_id FROM frames) GROUP BY v.msg_key),
late AS (SELECT v.msg_key, count(*) AS late FROM frames f JOIN valid v ON f.msg_id = v.msg_id
         WHERE f.received_at > f.ts + INTERVAL 60 SECOND GROUP BY v.msg_key)
SELECT r.msg_key, r.rows, r.messages, coalesce(i.invalid, 0) AS invalid,
       coalesce(d.duplicates, 0) AS duplicates, coalesce(l.late, 0) AS late
FROM raw r
LEFT JOIN inv i ON r.msg_key IS NOT DISTINCT FROM i.msg_key
LEFT JOIN dup d ON r.msg_key IS NOT DISTINCT FROM d.msg_key
LEFT JOIN late l ON r.msg_key IS NOT DISTINCT FROM l.msg_key"""

CAMERA_REGISTRY_AUDIT = f"""WITH {FRAMES_CTE},
ids AS (SELECT camera_id FROM cameras UNION SELECT camera_id FROM frames)
SELECT i.camera_id, c.camera_id IS NOT NULL AS registered,
       count(f.ts) AS frames, min(f.ts) AS first_ts, max(f.ts) AS last_ts,
       count(CASE WHEN f.ts >= c.retired_at THEN 1 END) AS after_retired
FROM ids i LEFT JOIN cameras c ON c.camera_id = i.camera_id
LEFT JOIN frames f ON f.camera_id = i.camera_id
GROUP BY i.camera_id, c.camera_id"""

MESSAGE_LATENESS = f"""WITH {FRAMES_CTE},
d AS (SELECT camera_id, date_trunc('hour', ts) AS hour_start,
             epoch_us(received_at) - epoch_us(ts) AS delay_us FROM frames)
SELECT camera_id, hour_start, count(*) AS frames,
       count(CASE WHEN delay_us > 60000000 THEN 1 END) AS late_frames,
       max(delay_us) / 1e6 AS max_delay_s,
       CAST(sum(delay_us) AS DOUBLE) / count(*) / 1e6 AS mean_delay_s
FROM d GROUP BY camera_id, hour_start"""

CAMERA_SKEW_PROFILE = """
SELECT msg_key, count(*) AS rows, count(*) / (SELECT count(*) FROM camera_messages) AS share
FROM camera_messages GROUP BY msg_key"""

CAMERA_WINDOW_COUNTS = f"""WITH {FRAMES_CTE}
SELECT camera_id, time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end,
       count(*) AS frames, sum(pass_count) AS riders
FROM frames GROUP BY ALL"""

WINDOW_EARLY_UPDATES = f"""WITH {FRAMES_CTE}
SELECT camera_id, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, count(*) AS frames,
       sum(pass_count) AS riders
FROM frames GROUP BY ALL"""

SLIDING_RIDERS = f"""WITH {FRAMES_CTE},
starts AS (SELECT camera_id, pass_count,
                  time_bucket(INTERVAL 10 SECOND, ts) - INTERVAL (k * 10) SECOND AS window_start
           FROM frames, range(6) t(k))
SELECT camera_id, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) AS frames, sum(pass_count) AS riders
FROM starts GROUP BY ALL"""

WINDOW_ALL_RIDERS = f"""WITH {FRAMES_CTE}
SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end,
       count(DISTINCT camera_id) AS cameras, count(*) AS frames, sum(pass_count) AS riders
FROM frames GROUP BY ALL"""

WINDOW_FRAME_PROFILE = f"""WITH {FRAMES_CTE}
SELECT camera_id, time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       list(pass_count ORDER BY ts) AS counts, max(pass_count) AS peak
FROM frames GROUP BY ALL"""

WINDOW_FILL_EMPTY = f"""WITH {FRAMES_CTE},
w AS (SELECT camera_id, time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
             count(*) AS frames, sum(pass_count) AS riders FROM frames GROUP BY ALL),
nxt AS (SELECT camera_id, ts, lead(ts) OVER (PARTITION BY camera_id ORDER BY ts) AS next_ts FROM frames),
gaps AS (SELECT camera_id, unnest(generate_series(time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND,
                                                  time_bucket(INTERVAL 10 SECOND, next_ts) - INTERVAL 10 SECOND,
                                                  INTERVAL 10 SECOND)) AS window_start
         FROM nxt WHERE next_ts IS NOT NULL AND next_ts <= ts + INTERVAL 300 SECOND)
SELECT camera_id, window_start, frames, riders FROM w
UNION ALL
SELECT camera_id, window_start, 0, 0 FROM gaps"""

FRAME_EVENT_TIMER = f"""WITH {FRAMES_CTE}
SELECT camera_id, ts, 'frame' AS kind, ts AS at FROM frames
UNION ALL
SELECT camera_id, ts, 'timer', ts + INTERVAL 5 SECOND FROM frames
WHERE ts + INTERVAL 5 SECOND <= (SELECT max(ts) FROM frames)"""

FRAME_PEAK_VALLEY = f"""WITH {FRAMES_CTE}
SELECT camera_id, ts, pass_count, CASE WHEN pass_count >= 1 THEN 1 ELSE -1 END AS status FROM frames"""

# Per-frame threshold from the camera's profile and the UTC hour of ts.
CLASSIFIED_CTE = """
hours AS (SELECT profile_id, hour_of_day, min(min_pass) AS min_pass FROM profile_hours GROUP BY ALL),
classified AS (
  SELECT f.camera_id, f.ts, f.pass_count, c.camera_id IS NOT NULL AS registered,
         CAST(CASE WHEN c.camera_id IS NULL THEN 1 ELSE coalesce(h.min_pass, p.default_min_pass) END AS INTEGER) AS min_pass,
         p.peak_frames, p.valley_frames, p.profile_id, p.profile_name, p.opens_min, p.closes_min
  FROM frames f LEFT JOIN cameras c ON c.camera_id = f.camera_id
  LEFT JOIN ride_profiles p ON p.profile_id = c.profile_id
  LEFT JOIN hours h ON h.profile_id = c.profile_id AND h.hour_of_day = hour(f.ts)
)"""

FRAME_CLASSIFY_HOURLY = f"""WITH {FRAMES_CTE}, {CLASSIFIED_CTE}
SELECT camera_id, ts, pass_count, min_pass,
       CASE WHEN pass_count >= min_pass THEN 1 ELSE -1 END AS status FROM classified"""


def _rides_cte(source: str, peak: str, p: str, v: str) -> str:
    """Debounced rides over ``source`` (camera_id, ts, pass_count, ...)."""
    return f"""
st AS (SELECT *, CASE WHEN {peak} THEN 1 ELSE -1 END AS status,
              {p} AS pf, {v} AS vf,
              row_number() OVER (PARTITION BY camera_id ORDER BY ts) AS k FROM {source}),
chg AS (SELECT *, CASE WHEN status IS DISTINCT FROM lag(status) OVER (PARTITION BY camera_id ORDER BY ts)
                   THEN 1 ELSE 0 END AS is_new FROM st),
rn AS (SELECT *, sum(is_new) OVER (PARTITION BY camera_id ORDER BY ts) AS run_id FROM chg),
runs AS (SELECT camera_id, run_id, any_value(status) AS status, min(ts) AS run_start, max(ts) AS run_end,
                count(*) AS len, sum(pass_count) AS riders, min(k) AS k0,
                any_value(pf) AS pf, any_value(vf) AS vf
         FROM rn GROUP BY camera_id, run_id),
ep AS (SELECT *, (status = -1 AND len >= vf) AS ending, (status = 1 AND len >= pf) AS qual,
              coalesce(sum(CASE WHEN status = -1 AND len >= vf THEN 1 ELSE 0 END)
                  OVER (PARTITION BY camera_id ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode
       FROM runs),
rides AS (SELECT camera_id, min(CASE WHEN qual THEN run_start END) AS start_time,
                 max(CASE WHEN qual THEN run_end END) AS end_time,
                 sum(CASE WHEN qual THEN riders END) AS riders,
                 max(CASE WHEN ending THEN k0 + vf - 1 END) AS close_k
          FROM ep GROUP BY camera_id, episode
          HAVING bool_or(ending) AND bool_or(qual)),
rides_closed AS (SELECT r.camera_id, r.start_time, r.end_time, CAST(r.riders AS BIGINT) AS riders, s.ts AS closed_at
                 FROM rides r JOIN st s ON s.camera_id = r.camera_id AND s.k = r.close_k)"""


RIDES_DEBOUNCED = f"""WITH {FRAMES_CTE}, {_rides_cte('frames', 'pass_count >= 1', '3', '10')}
SELECT camera_id, start_time, end_time, riders FROM rides_closed"""

_PROFILE_RIDES = f"""WITH {FRAMES_CTE}, {CLASSIFIED_CTE},
reg AS (SELECT * FROM classified WHERE registered),
{_rides_cte('reg', 'pass_count >= min_pass', 'peak_frames', 'valley_frames')},
prides AS (SELECT r.*, c.profile_id, p.profile_name, p.opens_min, p.closes_min
           FROM rides_closed r JOIN cameras c ON c.camera_id = r.camera_id
           JOIN ride_profiles p ON p.profile_id = c.profile_id),
inhours AS (SELECT * FROM prides
            WHERE (epoch_us(end_time) % 86400000000) / 60000000.0 >= opens_min
              AND (epoch_us(end_time) % 86400000000) / 60000000.0 < closes_min)"""

CAMERA_RIDE_JOB = f"""{_PROFILE_RIDES}
SELECT camera_id, start_time, end_time, riders, closed_at FROM rides_closed"""

RIDES_IN_BUSINESS_HOURS = f"""{_PROFILE_RIDES}
SELECT camera_id, start_time, end_time, riders FROM inhours"""

FIRST_RIDE_PER_DAY = f"""{_PROFILE_RIDES}
SELECT camera_id, CAST(end_time AS DATE) AS day, arg_min(start_time, end_time) AS start_time,
       min(end_time) AS end_time, arg_min(riders, end_time) AS riders
FROM inhours GROUP BY ALL"""

DAILY_RIDE_REPORT = f"""{_PROFILE_RIDES}
SELECT camera_id, CAST(end_time AS DATE) AS day, count(*) AS rides, sum(riders) AS riders,
       min(end_time) AS first_departure, max(end_time) AS last_departure,
       sum(riders) / count(*) AS mean_riders
FROM rides_closed GROUP BY ALL"""

RIDE_HEADWAYS = f"""{_PROFILE_RIDES},
h AS (SELECT camera_id, end_time, lag(end_time) OVER (PARTITION BY camera_id ORDER BY end_time) AS prev_end_time
      FROM rides_closed)
SELECT camera_id, end_time, prev_end_time, (epoch_us(end_time) - epoch_us(prev_end_time)) / 1e6 AS headway_s
FROM h WHERE prev_end_time IS NOT NULL"""

SITE_HOURLY_RIDERS = f"""{_PROFILE_RIDES}
SELECT profile_id, profile_name, date_trunc('hour', end_time) AS hour_start,
       count(DISTINCT camera_id) AS cameras, count(*) AS rides, sum(riders) AS riders
FROM prides GROUP BY ALL"""

CAMERA_INACTIVITY = f"""WITH {FRAMES_CTE},
n AS (SELECT camera_id, ts, lead(ts) OVER (PARTITION BY camera_id ORDER BY ts) AS next_ts FROM frames)
SELECT camera_id, ts AS last_seen, ts + INTERVAL 10 SECOND AS reported_at FROM n
WHERE next_ts IS NULL OR next_ts > ts + INTERVAL 10 SECOND"""

CAMERA_PERIODIC_STATUS = f"""WITH {FRAMES_CTE},
b AS (SELECT camera_id, ts, pass_count,
             make_timestamp(CAST(ceil(epoch_us(ts) / 60000000.0) AS BIGINT) * 60000000) AS first_tick FROM frames),
ticks AS (SELECT DISTINCT camera_id, first_tick + INTERVAL (k * 60) SECOND AS tick FROM b, range(5) t(k))
SELECT t.camera_id, t.tick,
       (SELECT arg_max(f.pass_count, f.ts) FROM frames f WHERE f.camera_id = t.camera_id AND f.ts <= t.tick) AS last_pass_count,
       (SELECT count(*) FROM frames f WHERE f.camera_id = t.camera_id AND f.ts > t.tick - INTERVAL 60 SECOND
          AND f.ts <= t.tick) AS frames_last_period
FROM ticks t"""

STATUS_SO_FAR = f"""WITH status AS ({CAMERA_PERIODIC_STATUS}), {FRAMES_CTE}
SELECT * FROM status WHERE tick <= (SELECT max(ts) FROM frames)"""

CAMERA_SESSIONS = f"""WITH {FRAMES_CTE},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 10 SECOND THEN 1 ELSE 0 END AS s
      FROM frames WINDOW w AS (PARTITION BY camera_id ORDER BY ts)),
i AS (SELECT *, sum(s) OVER (PARTITION BY camera_id ORDER BY ts) AS sid FROM g)
SELECT camera_id, min(ts) AS started_at, max(ts) AS last_frame_at, count(*) AS frames, sum(pass_count) AS riders
FROM i GROUP BY camera_id, sid"""

RIDE_DEPARTURE_JOB = f"""WITH {FRAMES_CTE},
s AS (SELECT camera_id, ts, sum(pass_count) OVER (PARTITION BY camera_id ORDER BY ts
          RANGE BETWEEN INTERVAL 9999999 MICROSECOND PRECEDING AND CURRENT ROW) AS people FROM frames),
p AS (SELECT *, lag(ts) OVER (PARTITION BY camera_id ORDER BY ts) AS pts,
             lag(people) OVER (PARTITION BY camera_id ORDER BY ts) AS ppeople FROM s)
SELECT camera_id, ts AS departed_at, CAST(people AS BIGINT) AS people FROM p
WHERE people > 5 AND NOT (pts IS NOT NULL AND ts - pts < INTERVAL 10 SECOND AND ppeople > 5)"""

# The cumulative detector, stepped frame by frame with a recursive CTE.
RIDE_CYCLES_CODED_JOB = f"""WITH RECURSIVE {FRAMES_CTE},
seq AS (SELECT camera_id, ts, pass_count, row_number() OVER (PARTITION BY camera_id ORDER BY ts) AS k FROM frames),
walk(camera_id, k, ts, peaks, valleys, people, closed) AS (
  SELECT camera_id, 0::BIGINT, NULL::TIMESTAMP, 0, 0, 0::BIGINT, false FROM (SELECT DISTINCT camera_id FROM frames)
  UNION ALL
  SELECT s.camera_id, s.k, s.ts,
         CASE WHEN n.p >= 3 AND n.v >= 10 THEN 0 ELSE n.p END,
         CASE WHEN n.p >= 3 AND n.v >= 10 THEN 0 ELSE n.v END,
         CASE WHEN n.p >= 3 AND n.v >= 10 THEN n.people ELSE n.people END,
         n.p >= 3 AND n.v >= 10
  FROM walk w JOIN seq s ON s.camera_id = w.camera_id AND s.k = w.k + 1,
  LATERAL (SELECT CASE WHEN w.closed THEN 0 ELSE w.peaks END + CASE WHEN s.pass_count >= 1 THEN 1 ELSE 0 END AS p,
                  CASE WHEN w.closed THEN 0 ELSE w.valleys END + CASE WHEN s.pass_count >= 1 THEN 0 ELSE 1 END AS v,
                  CASE WHEN w.closed THEN 0 ELSE w.people END + CASE WHEN s.pass_count >= 1 THEN s.pass_count ELSE 0 END AS people) n
)
SELECT camera_id, ts AS closed_at, people FROM walk WHERE closed"""

CAMERA_FRAME_GAPS = f"""WITH {FRAMES_CTE},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 10 SECOND THEN 1 ELSE 0 END AS s
      FROM frames WINDOW w AS (PARTITION BY camera_id ORDER BY ts)),
i AS (SELECT *, sum(s) OVER (PARTITION BY camera_id ORDER BY ts) AS sid FROM g),
sess AS (SELECT camera_id, min(ts) AS started_at, max(ts) AS last_frame_at, count(*) AS frames
         FROM i GROUP BY camera_id, sid)
SELECT s.camera_id, s.started_at, s.last_frame_at, c.frame_period_s, s.frames,
       CAST(floor((epoch_us(s.last_frame_at) - epoch_us(s.started_at)) / 1e6 / c.frame_period_s) + 1 AS BIGINT)
         AS expected_frames,
       greatest(CAST(floor((epoch_us(s.last_frame_at) - epoch_us(s.started_at)) / 1e6 / c.frame_period_s) + 1 AS BIGINT)
                - s.frames, 0) AS missing
FROM sess s JOIN cameras c ON c.camera_id = s.camera_id"""

CAMERA_REPAIR = rf"""WITH {FRAMES_CTE},
sent AS (SELECT msg_id, doc ->> '$.camera_id' AS cid, TRY_CAST(doc ->> '$.ts' AS BIGINT) AS ts_ms,
                doc ->> '$.cross_count' AS cc, cc_t = 'VARCHAR' AS quoted
         FROM fields WHERE jt = 'OBJECT' AND cid_t = 'VARCHAR' AND ts_t IN ('BIGINT', 'UBIGINT')
           AND (cc_t IN ('BIGINT', 'UBIGINT')
                OR (cc_t = 'VARCHAR' AND regexp_full_match(doc ->> '$.cross_count', '[0-9]+')))),
ids AS (SELECT lower(trim(camera_id, ' ')) AS k, any_value(camera_id) AS id FROM cameras
        GROUP BY k HAVING count(DISTINCT camera_id) = 1),
fixed AS (SELECT msg_id, coalesce(id, cid) AS camera_id, TRY_CAST(cc AS BIGINT) AS cc,
                 make_timestamp(CASE WHEN ts_ms BETWEEN 1 AND 99999999999 THEN ts_ms * 1000 ELSE ts_ms END * 1000) AS ts,
                 CAST(quoted AS INTEGER) + CAST(ts_ms BETWEEN 1 AND 99999999999 AS INTEGER)
                 + CAST(coalesce(id <> cid, false) AS INTEGER) AS faults
          FROM sent LEFT JOIN ids ON k = lower(trim(cid, ' ')))
SELECT camera_id, ts, CAST(arg_min(cc, msg_id) AS INTEGER) AS pass_count, min(msg_id) AS msg_id,
       arg_min(faults, msg_id) AS faults
FROM fixed WHERE faults > 0 AND cc BETWEEN 0 AND 2147483647
  AND NOT EXISTS (SELECT 1 FROM frames f WHERE f.camera_id = fixed.camera_id AND f.ts = fixed.ts)
GROUP BY camera_id, ts"""

RIDE_WAITS = f"""{_PROFILE_RIDES},
r AS (SELECT *, lag(end_time) OVER (PARTITION BY camera_id ORDER BY end_time) AS previous FROM rides_closed),
w AS (SELECT r.camera_id, r.start_time, r.end_time, r.riders, coalesce(sum(f.pass_count), 0) AS waiting
      FROM r LEFT JOIN frames f ON f.camera_id = r.camera_id AND f.ts < r.start_time
                               AND (r.previous IS NULL OR f.ts > r.previous)
      GROUP BY ALL)
SELECT camera_id, start_time, end_time, waiting, riders, waiting / nullif(riders, 0) AS wait_ratio FROM w"""


def settings_backtest(peak_frames: int, valley_frames: int, min_pass: int) -> str:
    """Rides and departures per camera under one setting."""
    return f"""WITH {FRAMES_CTE},
{_rides_cte('frames', f'pass_count >= {min_pass}', str(peak_frames), str(valley_frames))},
d AS ({RIDE_DEPARTURE_JOB}),
held AS (SELECT d.camera_id, d.departed_at, r.start_time FROM d JOIN rides_closed r
         ON r.camera_id = d.camera_id AND d.departed_at BETWEEN r.start_time AND r.end_time)
SELECT c.camera_id, {peak_frames} AS peak_frames, {valley_frames} AS valley_frames, {min_pass} AS min_pass,
       (SELECT count(*) FROM rides_closed r WHERE r.camera_id = c.camera_id) AS rides,
       (SELECT coalesce(sum(riders), 0) FROM rides_closed r WHERE r.camera_id = c.camera_id) AS riders,
       (SELECT count(DISTINCT start_time) FROM held h WHERE h.camera_id = c.camera_id) AS confirmed,
       (SELECT count(*) FROM d WHERE d.camera_id = c.camera_id)
       - (SELECT count(DISTINCT departed_at) FROM held h WHERE h.camera_id = c.camera_id) AS missed
FROM (SELECT DISTINCT camera_id FROM frames) c"""


SETTINGS_BACKTEST = " UNION ALL ".join(
    f"({settings_backtest(p, v, m)})" for p in (2, 3, 5) for v in (5, 10, 20) for m in (1, 2, 3))
