"""Rating analytics on Spark: load, split, profile, fit, tune and score user-movie ratings."""

__version__ = "0.1.0"
