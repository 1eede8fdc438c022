"""Hand-computed facts for three observations of one city on one evening.

The first observation was fetched twice, seconds apart; staging keeps both
rows, so the humidity mean is (80 + 80 + 81) / 3 = 80.33 -> 80.3, not 80.5.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skyroad import schemas
from skyroad.plans.weather_facts import weather_facts_3h, weather_facts_daily

UTC = dt.timezone.utc


def _row(observed, extracted, humidity):
    row = {c: None for c in schemas.RAW_WEATHER_COLUMNS}
    row.update(
        city_name="Berlin", city_id=2950159, country="DE",
        temperature=Decimal("10.4"), temp_min=Decimal("8.88"), temp_max=Decimal("11.1"), humidity=humidity,
        wind_speed=Decimal("9.83"), visibility=10000, weather_description="few clouds",
        sunrise_utc=dt.datetime(2025, 10, 4, 5, 12, 30, tzinfo=UTC),
        sunset_utc=dt.datetime(2025, 10, 4, 16, 37, 25, tzinfo=UTC),
        data_received_timestamp_utc=observed, extraction_timestamp_utc=extracted,
    )
    return row


def _rows(spark):
    rows = [
        _row(dt.datetime(2025, 10, 4, 20, 40, 5, tzinfo=UTC), dt.datetime(2025, 10, 4, 20, 45, 54, 528768, tzinfo=UTC),
             80),
        _row(dt.datetime(2025, 10, 4, 20, 40, 5, tzinfo=UTC), dt.datetime(2025, 10, 4, 20, 46, 1, 305803, tzinfo=UTC),
             80),
        _row(dt.datetime(2025, 10, 4, 20, 41, 30, tzinfo=UTC), dt.datetime(2025, 10, 4, 20, 48, 4, 425330, tzinfo=UTC),
             81),
    ]
    return spark.createDataFrame(rows, schemas.RAW_WEATHER)


def test_three_hour_golden_row(spark):
    facts = weather_facts_3h(_rows(spark), "2025-10-05 00:00:00").collect()
    assert len(facts) == 1
    f = facts[0]
    assert f.record_date == dt.datetime(2025, 10, 4, 18, 0)
    assert (f.avg_temp, f.avg_humidity, f.avg_wind_speed, f.avg_visibility) == (
        Decimal("10.4"), Decimal("80.3"), Decimal("9.83"), Decimal("10000.0"))
    assert f.maj_weather_description == "few clouds"
    # Twilight ended at 17:57:25, before the 18:00 bucket start: dark.
    assert f.is_dark == 3


def test_daily_golden_row(spark):
    facts = weather_facts_daily(_rows(spark), "2025-10-05 00:00:00.789").collect()
    assert len(facts) == 1
    f = facts[0]
    assert f.record_date == dt.date(2025, 10, 4)
    assert (f.avg_temp, f.min_temp, f.max_temp) == (Decimal("10.4"), Decimal("8.880000"), Decimal("11.100000"))
    assert (f.avg_humidity, f.avg_wind_speed, f.avg_visibility) == (80, Decimal("9.83"), 10000)
    assert f.load_timestamp == dt.datetime(2025, 10, 5, 0, 0, 0)
