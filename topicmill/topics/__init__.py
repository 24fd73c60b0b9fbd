"""Topic model training, scoring, evaluation and applications.

Online models are trained and scored with Spark ML. It cannot resume training or warm-start from given
topics, so those cases and full-batch training run the same updates in NumPy inside Spark tasks.
"""
