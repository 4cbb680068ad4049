"""Spark-native fleet safety analytics: staging validation, star schema, views,
change-point and survival models, rare-event sampling experiments and alerts."""
