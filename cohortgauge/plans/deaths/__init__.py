"""Death register processing and cohort coverage of registered deaths."""
