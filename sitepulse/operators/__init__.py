"""DataFrame operators: marts, incidents, scorecard, analyses, hygiene, checks, incremental upkeep."""
