"""A Spark data warehouse for card fraud detection: SCD2 history, nightly loads and fraud rules."""

__version__ = "0.1.0"
