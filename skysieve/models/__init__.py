"""Trainable detectors, implemented as Spark jobs around small NumPy kernels.

``trees``, ``lstm`` and ``cnn`` are the kernels; each processes one bounded batch. The other modules
handle sampling, batching, partitioning and aggregation.
"""
