"""Urea dosing analytics on Spark: clean sensor history, build features and labels, train and score NOx models, and turn them into rule-bounded pump setpoints."""
