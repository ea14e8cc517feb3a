"""vitalflow: Spark-native preparation, training, stream scoring and reporting for
patient measurements.

The library turns long-form clinical records into a labelled feature table, splits and
rebalances it, trains and evaluates a random-forest classifier, scores JSON
vital-sign messages through bronze, silver and gold layers with Structured Streaming,
and reports on the served records. Every step is a DataFrame plan that Spark executes
on its executors.
"""

__all__ = ["spec"]
