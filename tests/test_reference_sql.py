"""Every query with a reference formulation is compared with it, as a multiset
of rows, on the smallest scale and on the table copy with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from keyweave.plans import (camera, camera_sql, ride_reports, sensor_jobs, sensors, sensors_sql, text,
                            text_sql)

# (query function, reference SQL, columns compared). Columns whose wording is
# free (reasons, messages) are left out.
CASES = {
    "camera_frames": (camera.frames, camera_sql.CAMERA_FRAMES,
                      ["camera_id", "ts", "pass_count", "msg_id", "received_at"]),
    "camera_rejects": (camera.rejects, camera_sql.CAMERA_REJECTS,
                       ["msg_id", "msg_key", "received_at", "payload"]),
    "camera_data_quality": (camera.data_quality, camera_sql.CAMERA_DATA_QUALITY,
                            ["msg_key", "rows", "messages", "invalid", "duplicates", "late"]),
    "camera_registry_audit": (camera.registry_audit, camera_sql.CAMERA_REGISTRY_AUDIT,
                              ["camera_id", "registered", "frames", "first_ts", "last_ts", "after_retired"]),
    "message_lateness": (camera.lateness, camera_sql.MESSAGE_LATENESS,
                         ["camera_id", "hour_start", "frames", "late_frames", "max_delay_s", "mean_delay_s"]),
    "camera_skew_profile": (camera.skew_profile, camera_sql.CAMERA_SKEW_PROFILE, ["msg_key", "rows", "share"]),
    "camera_window_counts": (camera.window_counts, camera_sql.CAMERA_WINDOW_COUNTS,
                             ["camera_id", "window_start", "window_end", "frames", "riders"]),
    "sliding_riders": (camera.sliding_window_riders, camera_sql.SLIDING_RIDERS,
                       ["camera_id", "window_start", "window_end", "frames", "riders"]),
    "window_all_riders": (camera.all_camera_windows, camera_sql.WINDOW_ALL_RIDERS,
                          ["window_start", "window_end", "cameras", "frames", "riders"]),
    "window_frame_profile": (camera.window_profile, camera_sql.WINDOW_FRAME_PROFILE,
                             ["camera_id", "window_start", "counts", "peak"]),
    "window_fill_empty": (camera.filled_windows, camera_sql.WINDOW_FILL_EMPTY,
                          ["camera_id", "window_start", "frames", "riders"]),
    "frame_event_timer": (camera.event_timers, camera_sql.FRAME_EVENT_TIMER, ["camera_id", "ts", "kind", "at"]),
    "frame_peak_valley": (camera.peak_valley, camera_sql.FRAME_PEAK_VALLEY,
                          ["camera_id", "ts", "pass_count", "status"]),
    "frame_classify_hourly": (camera.classify_by_profile, camera_sql.FRAME_CLASSIFY_HOURLY,
                              ["camera_id", "ts", "pass_count", "min_pass", "status"]),
    "rides_debounced": (camera.debounced, camera_sql.RIDES_DEBOUNCED,
                        ["camera_id", "start_time", "end_time", "riders"]),
    "camera_ride_job": (camera.profile_rides, camera_sql.CAMERA_RIDE_JOB,
                        ["camera_id", "start_time", "end_time", "riders", "closed_at"]),
    "rides_in_business_hours": (camera.business_hour_rides, camera_sql.RIDES_IN_BUSINESS_HOURS,
                                ["camera_id", "start_time", "end_time", "riders"]),
    "first_ride_per_day": (camera.first_ride_each_day, camera_sql.FIRST_RIDE_PER_DAY,
                           ["camera_id", "day", "start_time", "end_time", "riders"]),
    "daily_ride_report": (camera.daily_report, camera_sql.DAILY_RIDE_REPORT,
                          ["camera_id", "day", "rides", "riders", "first_departure", "last_departure",
                           "mean_riders"]),
    "ride_headways": (camera.headways, camera_sql.RIDE_HEADWAYS,
                      ["camera_id", "end_time", "prev_end_time", "headway_s"]),
    "site_hourly_riders": (camera.site_hourly, camera_sql.SITE_HOURLY_RIDERS,
                           ["profile_id", "profile_name", "hour_start", "cameras", "rides", "riders"]),
    "camera_inactivity": (camera.inactivity, camera_sql.CAMERA_INACTIVITY,
                          ["camera_id", "last_seen", "reported_at"]),
    "camera_periodic_status": (camera.status_ticks, camera_sql.CAMERA_PERIODIC_STATUS,
                               ["camera_id", "tick", "last_pass_count", "frames_last_period"]),
    "camera_sessions": (camera.camera_sessions, camera_sql.CAMERA_SESSIONS,
                        ["camera_id", "started_at", "last_frame_at", "frames", "riders"]),
    "camera_frame_gaps": (camera.frame_gaps, camera_sql.CAMERA_FRAME_GAPS,
                          ["camera_id", "started_at", "last_frame_at", "frame_period_s", "frames",
                           "expected_frames", "missing"]),
    "ride_departure_job": (camera.ride_departures, camera_sql.RIDE_DEPARTURE_JOB,
                           ["camera_id", "departed_at", "people"]),
    "ride_cycles_coded_job": (camera.coded_ride_cycles, camera_sql.RIDE_CYCLES_CODED_JOB,
                              ["camera_id", "closed_at", "people"]),
    "camera_repair_job": (camera.repaired, camera_sql.CAMERA_REPAIR,
                          ["camera_id", "ts", "pass_count", "msg_id", "faults"]),
    "ride_wait_estimate": (ride_reports.ride_waits, camera_sql.RIDE_WAITS,
                           ["camera_id", "start_time", "end_time", "waiting", "riders", "wait_ratio"]),
    "ride_settings_backtest_job": (ride_reports.settings_backtest, camera_sql.SETTINGS_BACKTEST,
                                   ["camera_id", "peak_frames", "valley_frames", "min_pass", "rides", "riders",
                                    "confirmed", "missed"]),
    "overheat_incident_job": (sensor_jobs.group_incidents, sensors_sql.OVERHEAT_INCIDENTS,
                              ["gateway", "started_at", "ended_at", "sensors", "episodes", "max_temp"]),
    "sensor_ingest_job": (sensors.parsed_lines, sensors_sql.SENSOR_INGEST_JOB,
                          ["line_no", "sensor_id", "temperature", "read_at", "gateway", "valid"]),
    "split_reading_routes": (sensors.routes, sensors_sql.SPLIT_READING_ROUTES,
                             ["line_no", "route", "sensor_id", "temperature"]),
    "sensor_alert_job": (sensors.alerts, sensors_sql.SENSOR_ALERT_JOB,
                         ["sensor_id", "line_no", "read_at", "streak"]),
    "streak_alerts_event_order": (sensors.alerts_by_read_time, sensors_sql.STREAK_ALERTS_EVENT_ORDER,
                                  ["sensor_id", "line_no", "read_at", "streak"]),
    "alert_daily_summary": (sensors.alert_summary, sensors_sql.ALERT_DAILY_SUMMARY,
                            ["sensor_id", "day", "alerts", "first_alert_at", "last_alert_at"]),
    "window_sensor_stats": (sensors.window_stats, sensors_sql.WINDOW_SENSOR_STATS,
                            ["sensor_id", "window_start", "n", "min_temp", "max_temp", "mean_temp"]),
    "sensor_data_quality": (sensors.data_quality, sensors_sql.SENSOR_DATA_QUALITY,
                            ["gateway", "lines", "rejects", "resends", "late", "max_delay_s"]),
    "window_reading_fold": (sensors.folded_readings, sensors_sql.HOTTEST_READINGS,
                            ["gateway", "window_start", "line_no", "sensor_id", "read_at", "temperature"]),
    "sensor_alert_delay": (sensors.alert_delay, sensors_sql.SENSOR_ALERT_DELAY,
                           ["line_no", "sensor_id", "gateway", "read_at", "landed_at", "delay_s"]),
    "sensor_alert_throttle": (sensors.throttled_alerts, sensors_sql.SENSOR_ALERT_THROTTLE,
                              ["sensor_id", "window_start", "line_no", "read_at", "temperature"]),
    "sensor_breach_burst": (sensors.breach_bursts, sensors_sql.SENSOR_BREACH_BURST,
                            ["line_no", "sensor_id", "read_at", "breaches"]),
    "running_sensor_avg": (sensors.running_average, sensors_sql.RUNNING_SENSOR_AVG,
                           ["line_no", "sensor_id", "temperature", "n", "total", "mean"]),
    "last_n_readings": (sensors.recent_readings, sensors_sql.LAST_N_READINGS, ["line_no", "sensor_id", "recent"]),
    "sensor_totals_expiring": (sensors.expiring, sensors_sql.SENSOR_TOTALS_EXPIRING,
                               ["line_no", "sensor_id", "segment_start", "n", "total"]),
    "overheat_episodes": (sensors.overheat_episodes, sensors_sql.OVERHEAT_EPISODES,
                          ["sensor_id", "first_line_no", "last_line_no", "readings", "max_temp",
                           "started_at", "ended_at"]),
    "gateway_silence": (sensors.gateway_silence, sensors_sql.GATEWAY_SILENCE,
                        ["gateway", "silent_from", "silent_to", "silence_s"]),
    "reading_deltas": (sensors.deltas, sensors_sql.READING_DELTAS,
                       ["line_no", "sensor_id", "temperature", "prev_temperature", "delta"]),
    "token_stream_job": (text.token_rows, text_sql.TOKEN_STREAM_JOB, ["line_id", "position", "token"]),
    "word_pair_stream_job": (text.word_pairs, text_sql.WORD_PAIR_STREAM_JOB,
                             ["line_id", "position", "key", "count"]),
    "word_timer_job": (text.word_timers, text_sql.WORD_TIMER_JOB,
                       ["line_id", "position", "kind", "word", "at", "count"]),
    "word_count_window_job": (text.windowed_counts, text_sql.WORD_COUNT_WINDOW_JOB,
                              ["window_start", "window_end", "word", "count"]),
    "window_word_count_labeled": (text.labeled_counts, text_sql.WINDOW_WORD_COUNT_LABELED,
                                  ["word", "window_start", "window_end", "count", "label"]),
    "window_count_doubled": (text.doubled_counts, text_sql.WINDOW_COUNT_DOUBLED,
                             ["window_start", "word", "count", "doubled"]),
    "upper_processed_tokens": (text.upper_processed, text_sql.UPPER_PROCESSED_TOKENS,
                               ["line_id", "position", "processed"]),
    "running_line_count": (text.running_lines, text_sql.RUNNING_LINE_COUNT, ["line_id", "running_count"]),
    "word_totals_two_level": (text.word_totals, text_sql.WORD_TOTALS_TWO_LEVEL, ["level", "word", "count"]),
    "top_words_per_window": (text.hourly_top_words, text_sql.TOP_WORDS_PER_WINDOW,
                             ["hour_start", "rank", "word", "count"]),
    "client_activity_daily": (text.client_daily, text_sql.CLIENT_ACTIVITY_DAILY,
                              ["client_id", "day", "lines", "blank_lines", "tokens", "distinct_tokens"]),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, scale, name):
    fn, sql, cols = CASES[name]
    data_dir = f"{data_root}/{scale}"
    got = spark_rows(fn(spark, data_dir), cols)
    want = duck_rows(duck(data_dir), sql, cols)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_distinct_words_within_error(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    cols = ["hour_start", "tokens", "distinct_words"]
    got = {r[0]: r for r in spark_rows(text.hourly_distinct_words(spark, data_dir), cols)}
    want = {r[0]: r for r in duck_rows(duck(data_dir), text_sql.APPROX_DISTINCT_WORDS, cols)}
    assert got.keys() == want.keys()
    for hour, (_, tokens, est) in got.items():
        _, exact_tokens, exact = want[hour]
        assert tokens == exact_tokens
        assert est <= tokens
        assert abs(est - exact) <= 0.05 * exact, (hour, est, exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pass_quantiles_within_rank_error(spark, data_root, scale):
    import math

    data_dir = f"{data_root}/{scale}"
    got = spark_rows(camera.pass_quantiles(spark, data_dir),
                     ["camera_id", "hour_start", "frames", "p50", "p90"])
    con = duck(data_dir)
    groups = con.sql(f"""WITH {camera_sql.FRAMES_CTE}
        SELECT camera_id, date_trunc('hour', ts) AS h, list(pass_count ORDER BY pass_count) AS v
        FROM frames GROUP BY ALL""").fetchall()
    sorted_values = {(c, h.replace(tzinfo=None) if h.tzinfo else h): v for c, h, v in groups}
    assert len(got) == len(sorted_values)
    for cam, hour, n, p50, p90 in got:
        values = sorted_values[(cam, hour.astype("datetime64[us]").item() if hasattr(hour, "astype") else hour)]
        assert n == len(values)
        tol = max(1, 0.01 * n)
        for q, got_v in ((0.5, p50), (0.9, p90)):
            exact = math.ceil(q * n)
            ok = [values[i - 1] for i in range(1, n + 1) if abs(i - exact) <= tol]
            assert got_v in ok, (cam, hour, q, got_v)
