"""Models trained on historical orders. Training and scoring both run as Spark jobs over the full dataset."""
