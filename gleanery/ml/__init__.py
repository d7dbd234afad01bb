"""Machine learning on tabular data. Examples are rows with a key, a `features` array and a label."""
