"""The isolation forest detector: training, saving, scoring, calibration and evaluation."""
