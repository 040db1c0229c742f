"""Models trained on reviews. Models that grow with the data are stored as DataFrames, never on the driver."""
