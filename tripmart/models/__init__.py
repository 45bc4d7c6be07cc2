"""Models trained on trip data.

``fares``, ``durations``, ``payments`` and ``anomalies`` score individual trips and share an API:
``train(raw_df, path)`` fits and saves a model, ``load(spark, path)`` loads it, and
``score(raw_df, model)`` applies it, so new files can be scored without retraining.
"""
