"""Tests for selecting the first complete epochs without assembling the rest."""

from skysieve.operators.epochs import get_first_complete_readings


def test_returns_only_first_complete_epochs(spark):
    channels_by_epoch = {
        (None, 9): range(8),
        (1, None): range(8),
        (1, 1): range(7),
        (1, 2): [*range(8), 0],
        (1, 3): range(8),
        (1, 4): range(8),
        (2, 0): range(8),
    }
    rows = [
        (*epoch, channel, 1.0, 2.0)
        for epoch, channels in channels_by_epoch.items()
        for channel in channels
    ]
    schema = "receiver_id bigint, time bigint, channel int, ec double, lc double"
    actual = get_first_complete_readings(
        spark.createDataFrame(rows, schema), 2
    ).collect()
    expected = [row for row in rows if row[:2] in {(None, 9), (1, 3)}]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
