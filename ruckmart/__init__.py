"""Rugby match, team and player records, cleaned and modelled as a tested star schema on Spark."""

__version__ = "0.1.0"
