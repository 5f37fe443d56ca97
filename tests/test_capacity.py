"""Tests for disk report parsing, alerts and usage forecasts, using handcrafted inputs."""

from datetime import timedelta

from hustings import schemas
from hustings.plans.capacity import readings, trends
from tests.support import assert_rows, parse_utc, make_df, collect_tuples

START = parse_utc("2024-01-01 09:00")


def make_daily_reports_df(spark, **usage_by_host: list[int]):
    rows = [
        (host, START + timedelta(days=day), f"/dev/sda 9G 1G 8G {used_pct}% /")
        for host, series in usage_by_host.items()
        for day, used_pct in enumerate(series)
    ]
    return make_df(spark, schemas.DISK_REPORTS, rows)


def test_alert_bands_change_at_thresholds(spark):
    lines_df = readings.parse_report_lines(
        make_daily_reports_df(spark, a=[5, 59, 60, 79, 80, 100])
    )
    expected_bands = ["ok", "ok", "recommended", "recommended", "required", "required"]
    alerts_df = readings.with_alerts(lines_df)
    assert_rows(
        alerts_df.select("used_pct", "band"),
        zip([5, 59, 60, 79, 80, 100], expected_bands),
    )
    for used_pct, message in collect_tuples(alerts_df.select("used_pct", "message")):
        assert all(value in message for value in ("9G", "1G", "8G", f"{used_pct}%"))
    strict_alerts_df = readings.with_alerts(
        lines_df, readings.UsageThresholds(recommended=1, required=6)
    )
    assert_rows(
        strict_alerts_df.groupBy("band").count(), [("recommended", 1), ("required", 5)]
    )


def test_parser_skips_non_data_lines_and_preserves_line_numbers(spark):
    header = "Filesystem Size Used Avail Use% Mounted on"
    report = f"{header}\r\n\r\n a 1 0 1  7% /x  y \r\nb - - - - /z\r"
    lines_df = readings.parse_report_lines(
        make_df(spark, schemas.DISK_REPORTS, [("h", START, report)])
    )
    alerts_df = readings.with_alerts(lines_df)
    assert_rows(
        alerts_df.selectExpr("line_no", "used_pct", "mount", "band", "message IS NULL"),
        [(3, 7, "/x  y", "ok", False), (4, None, "/z", None, True)],
    )


def test_forecast_disk_usage(spark, many_partitions):
    reports_df = make_daily_reports_df(
        spark, up=[50, 52, 54], flat=[49] * 49, full=[82, 81, 80], short=[1, 2]
    )
    assert_rows(
        trends.forecast_disk_usage(reports_df).drop("mount", "readings"),
        [("up", 2.0, 54.0, 13.0), ("flat", 0.0, 49.0, None), ("full", -1.0, 80.0, 0.0)],
    )
