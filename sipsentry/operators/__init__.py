"""DataFrame operators: unnesting, merging, profiles, rules and reports."""
