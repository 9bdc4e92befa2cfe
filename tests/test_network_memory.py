"""Tests that the CNN allocates little memory per batch, using synthetic input."""

import tracemalloc
from collections.abc import Callable

import numpy as np

from skysieve.models import cnn
from skysieve.models.networks import Networks

FULL_BATCH = np.random.default_rng(5).normal(size=(147, 116))


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_cnn_reuses_buffers_across_batches():
    kernel = cnn.Kernel(Networks.fresh(["cnn"]).tensors()["cnn"])
    first_result = kernel.evaluate(FULL_BATCH, 20, True)
    kernel.evaluate(-FULL_BATCH[:50], 20, True)
    assert measure_peak_bytes(lambda: kernel.evaluate(FULL_BATCH, 20, True)) < 2**20
    np.testing.assert_equal(kernel.evaluate(FULL_BATCH, 20, True), first_result)
