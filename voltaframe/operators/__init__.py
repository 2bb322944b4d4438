"""DataFrame-to-DataFrame operators: cleaning, grouping, ordering, versions, charts."""
