"""Tests for saved pipelines: their contents, and batch and streaming scoring of new logs."""

import random

import numpy as np
import pandas as pd
import pytest
from skysieve.models.training import TooFewEpochs
from skysieve.sources.logs import load_uploaded_readings
from skysieve.sources.versioned import read_current
from skysieve.streaming.uploads import stream_spoofing_detections
from tests import brute_force, fleet


def make_uploads(rows: list[dict], file_id_offset: int = 0) -> list[dict]:
    return [
        {
            "file_id": file_id_offset + receiver,
            "receiver_id": receiver,
            "uploaded_at": fleet.ARRIVAL_TIME,
            "body": fleet.format_log_text(
                [row for row in rows if row["receiver_id"] == receiver]
            ),
        }
        for receiver in {row["receiver_id"] for row in rows}
    ]


def test_insufficient_history_raises_too_few_epochs(spark, make_dir):
    data_dir = make_dir(observations=fleet.make_clean_readings({1: range(20)}))
    with pytest.raises(TooFewEpochs):
        stream_spoofing_detections(spark, data_dir)
