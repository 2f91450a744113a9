"""Column names shared by the readings, feature and model tables."""

UNIT = "unit_number"
CYCLE = "time_cycles"

# Operating settings and sensors of a reading, in file order.
SETTINGS = [f"op_setting_{i}" for i in range(1, 4)]
SENSORS = [f"sensor_{i}" for i in range(1, 22)]
MEASUREMENTS = SETTINGS + SENSORS

# Only the first five sensors get rolling and difference features.
TREND_SENSORS = SENSORS[:5]
ROLLING_WINDOWS = (5, 10, 20)
LOOKBACK_WINDOWS = (5, 10)


def rolling_names(windows=ROLLING_WINDOWS, sensors=TREND_SENSORS):
    """Per window, per sensor: the mean, then the deviation."""
    names = []
    for w in windows:
        for s in sensors:
            names += [f"{s}_roll_mean_{w}", f"{s}_roll_std_{w}"]
    return names


def diff_names(sensors=TREND_SENSORS):
    return [f"{s}_diff" for s in sensors]


# The 59 model inputs in their fixed order: 3 settings, 21 sensors,
# 30 rolling statistics and 5 differences.
FEATURES = MEASUREMENTS + rolling_names() + diff_names()

READING_COLUMNS = (
    ["reading_id", "fleet", "split", UNIT, CYCLE] + MEASUREMENTS + ["received_at"]
)
