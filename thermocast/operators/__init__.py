"""DataFrame-to-DataFrame operators: cleaning, joins, ratings, profiles, scoring."""
