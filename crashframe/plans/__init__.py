"""Query plans: cleaning pipelines and the named jobs over the crash tables."""
