"""DataFrame operators: reporting, valid-time, history features, referential
lookups, default roll-ups, rules, column tools and data quality."""
